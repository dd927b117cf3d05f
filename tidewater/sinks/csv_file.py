"""Write a table as one CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import hadoop_path


def write_csv_file(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the only CSV file in a new folder and return its path.

    UTF-8 with one header line; every field is in quotes, a null as an empty one, and text is
    left as it is.  Timestamps are in UTC with six digits of their fraction.  One file means one
    writer: the rows stream through one task, which keeps none of them.
    """
    df.coalesce(1).write.csv(
        folder, header=True, quoteAll=True, escape='"', nullValue="", emptyValue="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    pattern, fs = hadoop_path(df.sparkSession, f"{folder}/*.csv")
    (written,) = fs.globStatus(pattern)
    return written.getPath().toString()
