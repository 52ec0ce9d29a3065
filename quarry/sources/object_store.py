"""Settings for S3-compatible object stores through Hadoop's ``s3a`` file system.

Any reader or writer works on ``s3a://bucket/path`` once these settings are on the session (they
must be in place before the session starts, or be passed to ``local_session`` / ``spark-submit``).
Credentials are taken from the standard environment variables by the provider chain, never from
code. The ``hadoop-aws`` and cloud-committer jars are supplied with the application.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Credential provider that reads AWS_ACCESS_KEY_ID / AWS_SECRET_ACCESS_KEY from the environment.
ENVIRONMENT_CREDENTIALS = "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider"


def s3a_settings(
    endpoint: str,
    path_style: bool = True,
    ssl: bool | None = None,
    committer: str = "magic",
) -> dict[str, str]:
    """Spark settings for an S3-compatible store at ``endpoint``.

    * path-style access (``http://host/bucket/key``), as most self-hosted stores need;
    * credentials from ``AWS_ACCESS_KEY_ID`` / ``AWS_SECRET_ACCESS_KEY`` via the environment provider;
    * an object-store committer (``magic`` by default) so job commit does not rename objects.
    """
    use_ssl = endpoint.startswith("https://") if ssl is None else ssl
    prefix = "spark.hadoop.fs.s3a."
    return {
        prefix + "endpoint": endpoint,
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(use_ssl).lower(),
        prefix + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        prefix + "aws.credentials.provider": ENVIRONMENT_CREDENTIALS,
        prefix + "committer.name": committer,
        prefix + "committer.magic.enabled": str(committer == "magic").lower(),
        "spark.sql.sources.commitProtocolClass": "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol",
        "spark.sql.parquet.output.committer.class": "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter",
    }


def is_object_store(uri: str) -> bool:
    """True for ``s3a://`` (and ``s3://``) locations."""
    return urlparse(uri).scheme in ("s3a", "s3")


def require_store_settings(spark: SparkSession, *uris: str) -> None:
    """Raise when one of ``uris`` is in an object store and the session lacks a setting of ``s3a_settings``."""
    if any(is_object_store(uri) for uri in uris):
        missing = [key for key in s3a_settings("") if spark.conf.get(key, None) is None]
        if missing:
            raise RuntimeError(f"start the session with s3a_settings(endpoint); missing: {', '.join(missing)}")
