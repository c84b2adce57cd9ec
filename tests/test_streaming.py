"""Streaming and incremental staging: every record once, across restarts and repeated runs."""

import os
from collections import Counter
from lakestage.streaming.stager import LOOKUP_TASKS, LandingStager, read_staged

# Made-up landing files: drifting headers, a BOM, CRLF line ends, a quoted line break, a marker,
# an empty file and a ragged record.
FILES = {
    "load=1/a.csv": "immunization_id,client_id,client_first_name,client_last_name,vaccine_code\n1,100000001,Ana,Reyes,V1\n2,100000002,Bo,\"Lee\nJr\",V2\n",
    "load=1/_SUCCESS": "",
    "load=2/b.csv": "﻿CLIENT_ID,immunization_id,client_last_name,client_first_name,facility_code\r\n100000003,3,Cruz,Cy,F9\r\n100000004,4,Diaz,Di\r\n",
    "load=2/empty.csv": "",
    "load=3/nested/c.csv": "immunization_id,client_id\n5,100000005\n5,100000005",
}


def deliver(folder, names):
    for n in names:
        path = os.path.join(folder, n)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(FILES[n])


def expected_ids():
    return Counter({"1": 1, "2": 1, "3": 1, "4": 1, "5": 2})


def test_stager_resumes_without_loss_or_repeats(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/silver/imm", f"{scratch}/ckpt"
    os.makedirs(landing)
    names = list(FILES)
    q = LandingStager(spark, landing, target, ckpt).start(processing_time="500 milliseconds")
    deliver(landing, names[:2])
    q.processAllAvailable()
    q.stop()
    q = LandingStager(spark, landing, target, ckpt).start(processing_time="500 milliseconds")
    deliver(landing, names[2:])
    q.processAllAvailable()
    q.stop()
    out = read_staged(spark, target)
    assert out.columns[:2] == ["immunization_id", "client_id"]
    assert out.columns[-2:] == ["client_full_name", "Address"]
    got = out.collect()
    assert Counter(r["immunization_id"] for r in got) == expected_ids()
    names_by_id = {r["immunization_id"]: r["client_full_name"] for r in got}
    assert names_by_id["2"] == "Bo Lee\nJr" and names_by_id["3"] == "Cy Cruz" and names_by_id["5"] is None
    assert {r["immunization_id"]: r["facility_code"] for r in got}["3"] == "F9"


def test_a_batch_looks_up_its_files_in_few_tasks(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i in range(300):
        with open(f"{landing}/{i}.csv", "w", encoding="utf-8") as f:
            f.write(f"immunization_id,client_id\n{i},100000001\n")
    before = spark.conf.get(LOOKUP_TASKS)
    q = LandingStager(spark, landing, f"{scratch}/silver/imm", f"{scratch}/ckpt").start(available_now=True)
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(q.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 300
    assert spark.conf.get(LOOKUP_TASKS) == before
    assert read_staged(spark, f"{scratch}/silver/imm").count() == 300


def test_available_now_runs_stage_only_new_files(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/silver/imm", f"{scratch}/ckpt"
    os.makedirs(landing)
    names = list(FILES)
    for group in (names[:1], names[1:3], names[3:], []):
        deliver(landing, group)
        LandingStager(spark, landing, target, ckpt).run_available()
    assert Counter(r["immunization_id"] for r in read_staged(spark, target).collect()) == expected_ids()
    # Files that a killed write left behind have no marker beside them and are never read.
    dead = f"{target}/batch-made-up-00000099/attempt"
    os.makedirs(dead)
    with open(f"{dead}/part-0.csv", "w") as f:
        f.write("immunization_id,client_id\n9,100000009\n")
    assert read_staged(spark, target).count() == 6


def test_run_killed_before_publishing_is_redone_once(spark, scratch):
    class Killed(LandingStager):
        def _publish(self, attempt):
            raise RuntimeError("killed")

    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/silver/imm", f"{scratch}/ckpt"
    os.makedirs(landing)
    names = list(FILES)
    deliver(landing, names[:1])
    LandingStager(spark, landing, target, ckpt).run_available()
    deliver(landing, names[1:])
    try:
        Killed(spark, landing, target, ckpt).run_available()
    except Exception:
        pass
    assert Counter(r["immunization_id"] for r in read_staged(spark, target).collect()) == Counter({"1": 1, "2": 1})
    LandingStager(spark, landing, target, ckpt).run_available()
    assert Counter(r["immunization_id"] for r in read_staged(spark, target).collect()) == expected_ids()


def test_two_stagers_share_a_target_without_loss(spark, scratch):
    target = f"{scratch}/silver/imm"
    for name in ("load=1/a.csv", "load=3/nested/c.csv"):
        landing = f"{scratch}/{name[:6]}"
        deliver(landing, [name])
        LandingStager(spark, landing, target, f"{scratch}/ckpt-{name[:6]}").run_available()
    assert Counter(r["immunization_id"] for r in read_staged(spark, target).collect()) == Counter({"1": 1, "2": 1, "5": 2})
