"""The Hive DDL branch of the catalog jobs, run in its own process with Hive
support, an embedded metastore and a temporary warehouse."""

import json
import os
import subprocess
import sys
import tempfile

SCRIPT = r'''
import json, os, sys
repo, tests, base, work = sys.argv[1:5]
sys.path.insert(0, repo); sys.path.insert(0, tests)
os.chdir(work)
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.warehouse.dir", work + "/warehouse")
         .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                 "jdbc:derby:;databaseName=" + work + "/metastore_db;create=true")
         .config("spark.sql.session.timeZone", "UTC").enableHiveSupport().getOrCreate())
if not spark.conf.get("spark.checkpoint.dir", None):
    spark.conf.set("spark.checkpoint.dir", work + "/checkpoints")
from compare import compare, duckdb_rows
from quarry.plans import connections as conn, people
from quarry.session import hive_enabled, job_database
from quarry.sources import catalog
out = {"hive": hive_enabled(spark)}
for name, job, sql in [("managed", people.hive_managed_copy, people.HIVE_MANAGED_COPY_SQL),
                       ("daily", conn.conn_daily_partitions, conn.DAILY_PARTITIONS_SQL),
                       ("bucketed", people.people_bucketed_table, people.PEOPLE_BUCKETED_TABLE_SQL)]:
    df = job(spark, base)
    out[name] = compare(df.collect(), duckdb_rows(base, sql)[1])
# A Ctrl-A text file made up for the test, with a null marker and a trailing space.
path = work + "/kv.txt"
with open(path, "w") as f:
    f.write("1\x01a \n2\x01\\N\n2\x01B\n")
table = job_database(spark) + ".src_check"
catalog.create_text_table(spark, table, "key INT, value STRING")
catalog.load_text_file(spark, table, path, "key INT, value STRING")
out["text"] = sorted(map(tuple, spark.table(table).collect()), key=repr)
print("RESULT " + json.dumps(out))
'''


def test_hive_branch():
    root = os.environ["TEST_DATA_DIR"]
    here = os.path.dirname(os.path.abspath(__file__))
    work = tempfile.mkdtemp(prefix="quarry-hive-")
    proc = subprocess.run(
        [sys.executable, "-c", SCRIPT, os.path.dirname(here), here, os.path.join(root, "sf0.01"), work],
        capture_output=True, text=True, timeout=900,
    )
    line = [ln for ln in proc.stdout.splitlines() if ln.startswith("RESULT ")]
    assert line, proc.stderr[-3000:]
    out = json.loads(line[0][len("RESULT "):])
    assert out["hive"] is True
    assert out["managed"] is None and out["daily"] is None and out["bucketed"] is None
    assert out["text"] == [[1, "a "], [2, "B"], [2, None]]
