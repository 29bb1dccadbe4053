import random
from collections import defaultdict
from itertools import combinations
from urllib.parse import unquote

import pytest

from starmart.sources.packing import pack_files, packed_files, plan_packing, restore_files


def assert_well_packed(rows, target):
    held = defaultdict(list)
    for _, size, stored in rows:
        held[stored].append(size)
    assert all(sum(sizes) <= target or len(sizes) == 1 for sizes in held.values())
    assert all(sum(a) + sum(b) > target for a, b in combinations(held.values(), 2))


@pytest.mark.parametrize("per_share", [7, 60, 1000])
def test_no_two_stored_files_would_fit_into_one(spark, per_share):
    made = random.Random(per_share)
    for largest in (30, 110, 400, 1300):
        sizes = [(f"f{i}", made.randint(1, largest)) for i in range(200)]
        rows = plan_packing(spark.createDataFrame(sizes, "source_file string, size_bytes long"), 1000, per_share).collect()
        assert sorted((name, size) for name, size, _ in rows) == sorted(sizes)
        assert_well_packed(rows, 1000)


def test_packed_files_are_restored_byte_for_byte(spark, tmp_path):
    # file contents made up for this test, odd characters and repeated lines included
    files = {
        "a b.csv": ["\ufeffid,name\r", "1,x\r", "", "1,x\r"], "A b.csv": ["id", "", ""], "ä=1.csv": ["größe,中", '"open'], "long.csv": ["z" * 500], "one.csv": [""],
    }
    lines = [(name, n, line) for name, held in files.items() for n, line in enumerate(held, 1)]
    frame = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    root = str(tmp_path / "packed")
    packed = pack_files(frame.repartition(5), root, target=100)
    assert sorted(packed.drop("stored_file").collect()) == sorted(lines)
    assert len(list((tmp_path / "packed").glob("*/*.parquet"))) == packed.select("stored_file").distinct().count() == 2
    restore_files(spark, root, list(files), str(tmp_path / "raw"))
    restored = {unquote(p.parent.name.split("=", 1)[1]): p.read_bytes() for p in (tmp_path / "raw").glob("*/*.txt")}
    assert restored == {name: "".join(line + "\n" for line in held).encode() for name, held in files.items()}


def test_no_files(spark, tmp_path):
    nothing = spark.createDataFrame([], "source_file string, line_no long, line string")
    assert pack_files(nothing, str(tmp_path / "packed")).count() == packed_files(spark, str(tmp_path / "packed")).count() == 0
