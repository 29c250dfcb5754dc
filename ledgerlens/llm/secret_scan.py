"""Find credentials in texts and tell live ones from widely copied examples.

Texts are searched with regular expressions by Spark itself. The hash of each candidate is
counted over the whole corpus by distinct owners and repositories: a value that several owners
have is an example that was copied around, one that stays with its owner looks live.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import number_rows, read_documents
from ledgerlens.sources.tables import write_table

#: Kind, pattern, and the characters that the value (the last group, or all) must have.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
    ("platform", r"((?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+)", 20),
    ("signed", r"(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 40),
    ("private", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*)", 40),
]
#: Where a value that followed a word such as "token:" can stand again without one.
ALONE = ("alone", r"([A-Za-z0-9+/_.-]+=*)", 6)
BASE = ("assign", "access", "hex")
#: A value found with so many owners is a copied example.
COPIED_OWNERS = 3
MASK = "[secret]"
#: A value after a word such as "token:" can be a secret if it mixes letters and digits or, inside
#: it, small and capital letters; anything else is an ordinary word or number.
MIXED = r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z][A-Z].*[a-z][A-Z]"
_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"
#: Numbers of an array that are added up one after the other before their sum is passed on.
BLOCK = 256


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often a function inside needs it."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """The sum of each number of an array and all before it.

    Each appended number copies the list before it. Sums are therefore taken in blocks, then over
    the blocks' totals, so that no long list is copied for each number.
    """

    def add(sums: Column, number: Column) -> Column:
        return F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0).cast("long")) + number)

    def in_blocks(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.aggregate(F.slice(all_numbers, at, BLOCK), none, add))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0).cast("long")))
        return _bind(
            F.aggregate(totals, none, add),
            lambda ends: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.when(i > 0, ends[i - 1]).otherwise(0)))),
        )

    none = F.array().cast("array<bigint>")
    return _bind(_bind(numbers, in_blocks), joined)


def _spans(matches: Column, text: Column, rank: int, rule: tuple[str, str, int]) -> Column:
    """The matches of one rule's pattern with their place in the text, in characters.

    What splitting at the matches leaves gives the distance from one match to the next.
    """
    kind, pattern, least = rule
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    ends = running_sums(F.zip_with(gaps, matches, lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("long")))

    def span(match: Column, end: Column) -> Column:
        start, value = end - F.char_length(match), F.regexp_extract(match, pattern, 1)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))

    spans = F.filter(F.zip_with(matches, ends, span), lambda s: F.char_length(s["value"]) >= least)
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPAN))


def scan_secrets(docs: DataFrame, repository: str = "source", owner: Column | None = None) -> DataFrame:
    """Rows ``doc_id, repository, owner, spans`` with every candidate, for each row of ``docs``.

    ``spans`` is sorted by place, then kind; overlapping candidates of different kinds all stay.
    Null and empty texts have none. ``owner`` is by default the part of the repository's name
    before the first slash.
    """
    name = F.col(repository).cast("string")
    owner = F.split_part(name, F.lit("/"), F.lit(1)) if owner is None else owner
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), name.alias("repository"), owner.alias("owner"))
    found = [F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"m{k}") for k, (_, pattern, _) in enumerate(PATTERNS)]
    spans = [_spans(F.col(f"m{k}"), F.col("text"), k, rule) for k, rule in enumerate(PATTERNS)]
    return rows.select("*", *found).select("doc_id", "repository", "owner", F.sort_array(F.concat(*spans)).alias("spans"))


def value_owners(scanned: DataFrame) -> DataFrame:
    """Rows ``value_hash, owners, repositories``: in how many of them each candidate value is.

    Rows without an owner or repository count together as one more.
    """
    values = scanned.select("repository", "owner", F.explode("spans.value").alias("value"))
    places = values.groupBy(F.sha2("value", 256).alias("value_hash"), "owner", "repository").agg(F.count("*").alias("n"))
    owners = places.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def live_places(scanned: DataFrame) -> DataFrame:
    """Rows ``doc_id, kind, start, end, value``: where a document has a value that looks live.

    Fewer than three owners have it, and if only the word before it gave it away, it is mixed.
    """
    places = scanned.select("doc_id", F.explode("spans").alias("span")).select("doc_id", "span.*")
    likely = places.where((F.col("kind") != "assign") | F.col("value").rlike(MIXED))
    rare = value_owners(scanned).where(F.col("owners") < COPIED_OWNERS)
    live = likely.join(rare, F.sha2("value", 256) == F.col("value_hash"), "left_semi")
    # A value ends where its match ends.
    return live.select("doc_id", "kind", (F.col("end") - F.char_length("value")).alias("start"), "end", "value")


def _places_alone(texts: DataFrame, live: DataFrame) -> DataFrame:
    """Rows ``doc_id, start, end``: where a text has one of its assigned live values once more."""
    trimmed = F.rtrim("value", F.lit(".")).alias("value")
    wanted = live.where("kind = 'assign'").select("doc_id", trimmed).distinct()
    texts = texts.join(wanted, "doc_id", "left_semi").withColumn("found", F.regexp_extract_all("text", F.lit(ALONE[1]), F.lit(0)))
    spans = texts.select("doc_id", F.explode(_spans(F.col("found"), F.col("text"), 0, ALONE)).alias("span"))
    words = spans.select("doc_id", "span.start", "span.value").where(F.col("value").rlike(MIXED)).select("doc_id", "start", trimmed)
    return words.join(wanted, ["doc_id", "value"], "left_semi").select("doc_id", "start", (F.col("start") + F.char_length("value")).alias("end"))


def _without(text: Column, gaps: Column, tail: Column) -> Column:
    """The parts ``first:last`` of a text and all from ``tail`` on, with masks in between.

    Characters of equal width make each part cheap to find in a long text.
    """

    def part(wide: Column, first: Column, last: Column) -> Column:
        return F.decode(F.substring(wide, (first * 4 + 1).cast("int"), ((last - first) * 4).cast("int")), "UTF-32")

    def parts(wide: Column) -> Column:
        rest = part(wide, tail, F.octet_length(wide) / 4)
        return F.array_append(F.transform(gaps, lambda g: part(wide, g["first"], g["last"])), rest)

    return F.array_join(_bind(F.encode(text, "UTF-32"), parts), MASK)


def mask_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live-looking value in ``text`` replaced by ``[secret]``.

    That is where it was found and, if a word such as "token:" gave it away, wherever it stands
    as a whole again in that text. Copied examples stay, and so do all rows and columns. Values
    that overlap get one mask.
    ``docs`` has ``doc_id, text, source``; rows may repeat a ``doc_id`` or have none.
    """
    spark = docs.sparkSession
    rows = number_rows(docs)
    texts = rows.select(F.col("key").alias("doc_id"), "row.text", "row.source")
    live = write_table(spark, live_places(write_table(spark, scan_secrets(texts), "secrets")), "live_places")
    places = live.select("doc_id", "start", "end").union(_places_alone(texts, live))
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("masked", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    gap = F.when(F.col("start") >= F.col("masked"), F.struct(F.col("masked").alias("first"), F.col("start").alias("last")))
    masks = places.groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail"))
    text = F.when(F.col("gaps").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("gaps"), F.col("tail")))
    return rows.join(masks, "key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _of_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of every document by kind and place, and how many values look live."""
    scanned = write_table(spark, scan_secrets(read_documents(spark, folder)), "secrets")
    count = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    live = live_places(scanned).groupBy("doc_id").agg(F.count_distinct("value").alias("live"))
    return scanned.join(live, "doc_id", "left").select(
        "doc_id",
        *count,
        F.sha2(_listed(_of_kind(*BASE)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("n_live_values"),
    )
