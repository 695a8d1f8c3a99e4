"""Raw files of the manifest and of radar scans as typed tables. All rows are made up for the test."""

import json

import pytest

from prismark.plans.passengers import import_manifest
from prismark.plans.radar import import_scans
from prismark.sources.files import read_csv

TRAIN = '''ticket,passenger_id,survived,pclass,name,sex,age,sibsp,parch,fare,cabin,embarked
007,1,1,3,"Dahl, Mr. Ole ""Ole\\""",male,0.42,0,0,7.25,,S
"A/5 1
22",2,0,1," Ñandú, Mrs. Eva
 (born É.) ",female,,1,0,,"C 1, C 2",
'''
TEST = 'passenger_id,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked\n3,2,"",male,30,0,0,LINE,1e2,T,Q\n'


def test_manifest(spark, tmp_path):
    (tmp_path / "train.csv").write_text(TRAIN)
    (tmp_path / "test.csv").write_text(TEST)
    rows = import_manifest(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv")).orderBy("passenger_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "train", 1, 3, 'Dahl, Mr. Ole "Ole\\"', "male", 0.42, 0, 0, "007", 7.25, None, "S"),
        (2, "train", 0, 1, " Ñandú, Mrs. Eva\n (born É.) ", "female", None, 1, 0, "A/5 1\n22", None, "C 1, C 2", None),
        (3, "test", None, 2, None, "male", 30.0, 0, 0, "LINE", 100.0, "T", "Q")]


def test_other_columns_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x\n1,2\n")
    with pytest.raises(ValueError, match="columns"):
        read_csv(spark, str(tmp_path / "a.csv"), "id long, y int")


def test_scans(spark, tmp_path):
    record = lambda **own: {"band_1": [1.5, -2], "band_2": [], "inc_angle": 39.5} | own
    (tmp_path / "train.json").write_text(json.dumps([record(id="a", is_iceberg=1), record(id="b", is_iceberg=0, inc_angle="na")], indent=1))
    (tmp_path / "test.json").write_text(json.dumps([record(id="c", band_1=[3, None]), record(id="d", inc_angle=None)]))
    rows = import_scans(spark, str(tmp_path / "train.json"), str(tmp_path / "test.json")).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a", "train", 1, 39.5, [1.5, -2], []), ("b", "train", 0, None, [1.5, -2], []),
                                        ("c", "test", None, 39.5, [3, None], []), ("d", "test", None, None, [1.5, -2], [])]
