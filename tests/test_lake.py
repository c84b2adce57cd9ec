"""Dataset writes and reads: lossless CSV, appends, full reloads, refusal to overwrite the input, catalog."""

import pytest
from pyspark.sql import functions as F

from helpers import bag
from lakestage.jobs import loads as J
from lakestage.plans.staging import STAGED_TYPES, stage_dataset
from lakestage.sources import lake as lake_module
from lakestage.sources import single
from lakestage.sources.lake import DatasetReadError, Lake, SelfOverwriteError
from lakestage.session import CSV_WRITE_OPTIONS

# Made-up text that CSV mangles with default options.
TRICKY = [
    ("1", 'say "hi", ok', "line1\nline2", "  spaced  "),
    ("2", "back\\slash", "", "Ωmega 李"),
    ("3", None, "x,y", "\ttab"),
]


def tricky(spark):
    return spark.createDataFrame(TRICKY, "id string, a string, b string, c string")


def test_csv_round_trip_is_lossless(spark, scratch):
    out = J.csv_round_trip(tricky(spark), scratch).first()
    assert (out["rows_written"], out["rows_read"], out["rows_changed"]) == (3, 3, 0)


def test_bronze_round_trip(spark, data_dir, scratch):
    df = spark.read.parquet(f"{data_dir}/sf0.01/immunization.parquet")
    out = J.csv_round_trip(df, scratch).first()
    assert out["rows_written"] == out["rows_read"] == df.count()
    assert out["rows_changed"] == 0


def test_append_reload_and_refusal(spark, scratch):
    lake = Lake(spark, scratch)
    df = tricky(spark)
    back = J.append_loads(lake, [df, df.where("id = '1'")], ("d", "s"))
    assert back.count() == 4
    back = J.reload_after_append(lake, df, df.where("id = '2'"), ("d", "r"))
    assert [r["id"] for r in back.collect()] == ["2"]
    with pytest.raises(SelfOverwriteError):
        lake.write_dataset(lake.read_dataset("d", "s").where("id = '1'"), "d", "s", full_reload=True)
    assert lake.read_dataset("d", "s").count() == 4


def test_missing_dataset_names_it(spark, scratch):
    with pytest.raises(DatasetReadError, match="nowhere/none"):
        Lake(spark, scratch).read_dataset("nowhere", "none")


def test_single_file_write(spark, scratch):
    lake = Lake(spark, scratch)
    out = J.single_file_write(lake, tricky(spark).repartition(3), ("d", "one")).first()
    assert (out["files"], out["rows"]) == (1, 3)


def test_single_file_is_filled_by_many_tasks(spark, scratch, monkeypatch):
    ranges = []
    monkeypatch.setattr(single, "RANGE_BYTES", 10_000)
    monkeypatch.setattr(lake_module, "join_files", lambda *args: ranges.append(single.join_files(*args)))
    lake = Lake(spark, scratch)
    rows = spark.range(0, 3000, 1, 6).select(F.col("id").cast("string"), F.lit('a "b",\nc').alias("text"))
    assert lake.write_dataset(rows, "d", "one", single_file=True) == 3000
    assert lake.write_dataset(rows.where("id > 4"), "d", "one", single_file=True, full_reload=True) == 2995
    assert all(n > 3 for n in ranges) and len(ranges) == 2
    files = [r["path"] for r in lake.list_dataset_files("d", "one").collect() if r["path"].endswith(".csv")]
    assert len(files) == 1
    assert [tuple(r) for r in lake.read_dataset("d", "one").collect()] == [(str(i), 'a "b",\nc') for i in range(5, 3000)]


def test_single_file_is_added_to_earlier_loads(spark, scratch):
    lake = Lake(spark, scratch)
    lake.write_dataset(tricky(spark), "d", "more")
    assert lake.write_dataset(tricky(spark).where("false"), "d", "more", single_file=True) == 0
    assert lake.write_dataset(tricky(spark), "d", "more", single_file=True) == 3
    assert bag(lake.read_dataset("d", "more").collect()) == bag(TRICKY * 2)


def test_zero_row_table_writes_header(spark, scratch):
    lake = Lake(spark, scratch)
    lake.write_dataset(tricky(spark).where("false"), "d", "empty")
    assert lake.read_dataset("d", "empty").columns == ["id", "a", "b", "c"]


def test_catalog_table_sees_appends(spark, scratch):
    lake = Lake(spark, scratch)
    lake.write_dataset(tricky(spark), "catdb", "things")
    t = J.register_and_scan(lake, "catdb", "things")
    assert t.count() == 3
    lake.write_dataset(tricky(spark), "catdb", "things")
    assert spark.table("catdb.THINGS").count() == 6
    assert J.sql_preview(spark, "catdb.things", ["id", "a"], order_by=["id"]).count() == 5


def test_stage_dataset_counts_and_columns(spark, data_dir, scratch):
    df = spark.read.parquet(f"{data_dir}/odd/immunization.parquet").withColumn("extra_col", F.lit("e"))
    df.write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/bronze/imm")
    lake = Lake(spark, scratch)
    report = stage_dataset(lake, ("bronze", "imm"), ("silver", "imm"), types=STAGED_TYPES)
    assert report.rows_in == report.rows_written == df.count()
    assert len(report.preview) == 5
    out = lake.read_dataset("silver", "imm")
    assert out.columns == ["immunization_id", "client_id", "vaccine_code", "administration_date", "ingested_at",
                           "extra_col", "client_full_name", "Address"]


def test_staging_plan_has_no_shuffle_or_python(spark, data_dir, scratch):
    from lakestage.plans.staging import stage

    df = spark.read.parquet(f"{data_dir}/sf0.01/immunization.parquet")
    text = stage(df)
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        text.explain("formatted")
    s = buf.getvalue()
    assert "Exchange" not in s and "Python" not in s and "ArrowEval" not in s
    assert "client_ssn" not in s.split("ReadSchema")[1].split("\n")[0]


def test_read_dataset_merged_schema_and_row_index(spark, scratch):
    import os

    # Made-up files whose headers disagree on order and columns.
    folder = f"{scratch}/d/drift"
    os.makedirs(f"{folder}/b/nested")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("k,x,y\n1,a,b\n2,c,d\n")
    with open(f"{folder}/b/nested/c.csv", "w") as f:
        f.write("Y,k,z\ne,3,f\n")
    lake = Lake(spark, scratch)
    out = lake.read_dataset("d", "drift", row_index="row_index", types={"k": "int"})
    rows = sorted(out.collect(), key=lambda r: r["row_index"])
    assert [(r["k"], r["x"], r["y"], r["z"], r["row_index"]) for r in rows] == [
        (1, "a", "b", None, 0), (2, "c", "d", None, 1), (3, None, "e", "f", 2)
    ]


def test_listing_keeps_markers_and_empty_files_at_any_depth(spark, scratch):
    import os

    from lakestage.sources.files import list_files

    # Made-up tree: files directly under the root, one deep folder, markers and an empty file.
    for rel, text in {"a.csv": "x\n1\n", "_SUCCESS": "", "one/two/three/b.csv": "x\n2\n",
                      "one/two/empty.csv": "", "one/.hidden": "h", "z/_SUCCESS": ""}.items():
        os.makedirs(os.path.dirname(f"{scratch}/{rel}") or scratch, exist_ok=True)
        with open(f"{scratch}/{rel}", "w") as f:
            f.write(text)
    got = {r["path"].split(scratch + "/", 1)[1]: r["length"] for r in list_files(spark, scratch, tasks=4).collect()}
    assert got == {"a.csv": 4, "_SUCCESS": 0, "one/two/three/b.csv": 4, "one/two/empty.csv": 0,
                   "one/.hidden": 1, "z/_SUCCESS": 0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_survive_a_csv_round_trip(spark, data_dir, scratch, scale):
    docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet")
    out = J.csv_round_trip(docs, scratch).first()
    assert out["rows_written"] == out["rows_read"] == docs.count()
    assert out["rows_changed"] == 0


def test_read_with_schema_rejects_reordered_files(spark, scratch):
    import os

    from pyspark.sql import types as T

    # Made-up files whose columns are swapped: reading by position would swap the values silently.
    folder = f"{scratch}/d/swapped"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("k,x\n1,a\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("x,k\nb,2\n")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("x", T.StringType())])
    lake = Lake(spark, scratch)
    with pytest.raises(Exception):
        lake.read_dataset("d", "swapped", schema=schema).collect()
    merged = lake.read_dataset("d", "swapped", merge_schema=True)
    assert sorted((r["k"], r["x"]) for r in merged.collect()) == [("1", "a"), ("2", "b")]


def test_written_files_are_cut_at_the_record_bound(spark, scratch):
    from lakestage.sources.files import is_hidden_name, list_files

    lake = Lake(spark, scratch)
    df = spark.range(0, 5).selectExpr("CAST(id AS STRING) AS id").coalesce(1)
    assert lake.write_dataset(df, "d", "cut", max_records_per_file=2) == 5
    files = list_files(spark, lake.path("d", "cut")).where(~is_hidden_name(F.col("path"))).count()
    assert files == 3
    assert lake.read_dataset("d", "cut").count() == 5


@pytest.mark.parametrize("folder", ["my lake", "données", "50%20off"])
def test_reload_from_itself_is_refused_under_any_root(spark, scratch, folder):
    lake = Lake(spark, f"{scratch}/{folder}")
    lake.write_dataset(spark.createDataFrame([("a", "b")], "x string, y string"), "d", "s")
    with pytest.raises(SelfOverwriteError):
        lake.write_dataset(lake.read_dataset("d", "s"), "d", "s", full_reload=True)
    assert lake.read_dataset("d", "s").count() == 1


def test_merge_refuses_a_table_it_did_not_write(spark, scratch):
    from lakestage.plans.merge import merge_latest

    rows = spark.createDataFrame([("k", 2)], "id string, version int")
    rows.write.parquet(scratch)
    with pytest.raises(ValueError):
        merge_latest(spark, scratch, rows, "id", "version")
    assert spark.read.parquet(scratch).count() == 1


def test_round_trip_notices_a_shifted_value(spark, scratch, monkeypatch):
    from lakestage.jobs import loads

    df = spark.createDataFrame([(None, "a")], "x string, y string")
    # Reading back with the columns swapped stands for a value that slips into its neighbour.
    monkeypatch.setattr(loads, "_blank_as_null", lambda d: d if d is df else d.select(d.y.alias("x"), d.x.alias("y")))
    assert loads.csv_round_trip(df, scratch).first()["rows_changed"] == 1


def test_numpy_columns_keep_their_types(spark):
    import numpy as np

    from lakestage.sources.literal import from_columns

    df = from_columns(spark, {"i": np.array([1, 2]), "f": np.array([0.5, np.nan]), "g": [np.int64(3), np.int64(4)]})
    assert [t for _, t in df.dtypes] == ["bigint", "double", "bigint"]


def test_codes_with_a_line_break_are_not_clean(spark):
    from lakestage.operators.infer import INTEGER_TEXT

    assert spark.createDataFrame([("12\n",)], "c string").where(f"c rlike r'{INTEGER_TEXT}'").count() == 0


def test_damaged_file_names_its_dataset(spark, scratch):
    import gzip
    import os

    from lakestage.plans.staging import Recipe, stage_dataset

    # A made-up compressed file that ends in the middle: its header can be read, its last records cannot.
    os.makedirs(f"{scratch}/in/bronze/damaged")
    whole = gzip.compress(("k,v\n" + "".join(f"{i},{i * 7919 % 10007}\n" for i in range(200_000))).encode())
    with open(f"{scratch}/in/bronze/damaged/a.csv.gz", "wb") as f:
        f.write(whole[: len(whole) // 2])
    lake = Lake(spark, f"{scratch}/in", f"{scratch}/out")
    with pytest.raises(DatasetReadError, match="cannot read dataset bronze/damaged"):
        stage_dataset(lake, ("bronze", "damaged"), ("silver", "x"), Recipe(derive=dict))


def test_compressed_datasets_read_back(spark, scratch):
    rows = spark.createDataFrame([(1, 'a "b",\nc'), (2, None), (3, " d ")], "id int, v string").repartition(2)
    lake = Lake(spark, scratch, compression="gzip")
    assert lake.write_dataset(rows, "d", "packed") == 3
    names = lake.list_dataset_files("d", "packed").where("path not like '%_SUCCESS'").collect()
    assert names and all(r["path"].endswith(".csv.gz") for r in names if "/." not in r["path"])
    back = lake.read_dataset("d", "packed", types={"id": "int"})
    assert sorted(map(tuple, back.collect())) == [(1, 'a "b",\nc'), (2, None), (3, " d ")]
    with pytest.raises(DatasetReadError, match="compressed"):
        lake.read_dataset("d", "packed", merge_schema=True)
