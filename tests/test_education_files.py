"""Uploads appended to the education table.  The people in the files are made up."""

from pyspark.sql import functions as F

from tidewater.plans import education_files
from tidewater.session import work_dir

HEADER = "Full Name,AGE,Education_Level,Major,Year Started Education,Year Completed Education,Type of Educational Institution,Average Grade"
SWAPPED = "age,full_name,education_level,major,year_started_education,year_completed_education,type_of_educational_institution,average_grade"
COLUMNS = ("id bigint, full_name string, age bigint, education_level string, major string, year_started_education bigint, "
           "year_completed_education bigint, type_of_educational_institution string, average_grade double")


def upload(spark, files):
    return spark.createDataFrame([(p, bytearray(b.encode())) for p, b in files.items()], "path string, content binary")


def test_uploads_are_checked_and_loaded_once(spark):
    folder = work_dir(spark, "test-education-files")
    spark.sql("DROP TABLE IF EXISTS test_education")
    spark.createDataFrame([(7, " Ann ", 30, None, None, None, None, None, 1.5)], COLUMNS).write.option("path", f"{folder}/table").saveAsTable("test_education")
    a = f"{HEADER}\nBo,+41,NA,Law,2001,2005,Public,3.5\n\nCy,4.5,x,x,1,2,x,1\nDi,1,x\n Ed ,9223372036854775808,x,x,1,2,x,1\n"
    b = f"{SWAPPED}\n,Flo,,,,,,1e1\n,Flo,,,,,,1e1\n50,Gus,,,,,,NaN\n50,Gus,,,,,,1 \n"
    first = {"/z/a.csv": a, "/a/copy of a.csv": a, "/m/b.csv": b, "/m/b.CSV": b + "1,no,,,,,,\n", "/m/other.csv": "id,x\n1,2\n"}
    education_files.append_files(spark, upload(spark, first), "test_education", folder)

    def people():
        return [tuple(r) for r in spark.table("test_education").select("id", "full_name", "age", "average_grade").orderBy("id").collect()]

    want = [(7, " Ann ", 30, 1.5), (8, "Bo", 41, 3.5), (9, "Flo", None, 10.0), (10, "Flo", None, 10.0), (11, "Gus", 50, None)]
    assert people() == want
    bad = spark.read.parquet(f"{folder}/quarantine").orderBy("path", "row_no").select("path", "row_no", "reason").collect()
    assert [tuple(r) for r in bad] == [
        ("/a/copy of a.csv", 2, "bad_value:age"), ("/a/copy of a.csv", 3, "field_count"), ("/a/copy of a.csv", 4, "bad_value:age"),
        ("/m/b.csv", 4, "bad_value:average_grade"),
    ]

    # the same bytes add nothing, whatever their name; a new file goes on with the ids
    again = {"/new/name.csv": a, "/new/c.csv": f"{SWAPPED}\n1,Hal,,,,,,\n"}
    education_files.append_files(spark, upload(spark, again), "test_education", folder)
    assert people() == [*want, (12, "Hal", 1, None)]

    # a load that stopped before its rows were written is done again
    spark.createDataFrame([("0" * 64, "/lost.csv", 13)], "upload string, path string, first_id long").write.parquet(f"{folder}/ledger/load=stopped")
    lost = upload(spark, {"/lost.csv": f"{SWAPPED}\n2,Ida,,,,,,\n"})
    stopped = lost.select(F.sha2("content", 256).alias("upload"), "path", F.lit(13).cast("long").alias("first_id"))
    stopped.write.parquet(f"{folder}/ledger/load=stopped2")
    education_files.append_files(spark, lost, "test_education", folder)
    assert people()[-1] == (13, "Ida", 2, None)
    spark.sql("DROP TABLE test_education")
