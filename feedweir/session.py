"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession


def session_settings(metastore_uri: str | None = None) -> dict[str, str]:
    """Return the Spark config for a CLI session, using the Hive metastore if a URI is given."""
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    if metastore_uri:
        settings["spark.sql.catalogImplementation"] = "hive"
        settings["spark.hadoop.hive.metastore.uris"] = metastore_uri
    return settings


def create_session(command_name: str, metastore_uri: str | None = None) -> SparkSession:
    """Get or create the session for a command. Master and packages come from `spark-submit`."""
    builder = SparkSession.builder.appName(f"feedweir {command_name}")
    return builder.config(map=session_settings(metastore_uri)).getOrCreate()
