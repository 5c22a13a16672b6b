"""Settings for tables on an S3-compatible object store reached through ``s3a://``."""

from __future__ import annotations


def s3a_options(endpoint: str, access_key: str | None = None, secret_key: str | None = None,
                path_style: bool = True) -> dict[str, str]:
    """Spark settings for an S3-compatible endpoint with path-style addressing.

    Pass them to ``SparkSession.builder.config`` (or ``build_session(extra=...)``);
    every source and sink then works on ``s3a://bucket/...`` paths.  Credentials
    are best left to the cluster's credential provider and omitted here.
    """
    conf = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.fast.upload": "true",
    }
    if access_key is not None:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key is not None:
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return conf
