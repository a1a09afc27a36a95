"""Write-once result tables."""

from pyspark.sql import DataFrame

from shelftalk.workspace import generate_output_path


def publish(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if the output path already exists."""
    path = output_dir or generate_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
