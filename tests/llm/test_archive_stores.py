"""Archives are written to and read from the stores that Spark's own addresses name."""

from pyarrow import fs

from ledgerlens.llm.warc import open_store, s3_options


def test_settings_of_the_session_apply():
    # Made-up keys.
    settings = {"fs.s3a.access.key": "a", "fs.s3a.secret.key": "b", "fs.s3a.endpoint": "http://store:9000", "fs.s3a.path.style.access": "true"}
    assert s3_options(settings.get) == {"access_key": "a", "secret_key": "b", "endpoint_override": "store:9000", "scheme": "http"}
    plain = {"fs.s3a.endpoint": "store:9000", "fs.s3a.connection.ssl.enabled": "false"}
    assert s3_options(plain.get) == {"endpoint_override": "store:9000", "scheme": "http"}
    assert s3_options({}.get) == {}


def test_addresses_as_spark_writes_them(tmp_path):
    options = {"access_key": "a", "secret_key": "b", "region": "eu-central-1"}
    store, path = open_store("s3a://bucket/some/folder", options)
    assert isinstance(store, fs.S3FileSystem) and store.region == "eu-central-1" and path == "bucket/some/folder"
    for address in (str(tmp_path), f"file://{tmp_path}", f"file:{tmp_path}"):
        store, path = open_store(address, options)
        assert isinstance(store, fs.LocalFileSystem) and path == str(tmp_path)
