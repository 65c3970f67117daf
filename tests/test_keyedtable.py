"""Tables of running results: merged folders, repeated batches and readers in between."""

import glob

import pytest

from tidepool.streaming import keyedtable


def batch(spark, number):
    """Made-up totals: every batch changes two of seven keys, one of them null."""
    return spark.createDataFrame([(str(number % 7) if number % 7 else None, number), ("x", -number)], "word string, total long")


def expected(numbers):
    found = {}
    for number in numbers:
        found |= {str(number % 7) if number % 7 else None: number, "x": -number}
    return found


def latest(spark, folder):
    return {r.word: r.total for r in keyedtable.read_latest(spark, folder, ["word"]).collect()}


def test_folders_are_merged(spark, scratch):
    write = keyedtable.batch_writer(scratch, ["word"], fan_in=3)
    for number in range(30):
        write(batch(spark, number), number)
        assert len(keyedtable._manifests(spark, scratch)[0]) <= 8
    assert latest(spark, scratch) == expected(range(30))
    # 30 batches are 27 + 3.
    assert [level for _, _, level, _ in keyedtable._manifests(spark, scratch)[0]] == [3, 1]


@pytest.mark.parametrize("stopped_at", [3, 4, 9])
def test_a_repeated_batch_changes_nothing(spark, scratch, stopped_at, monkeypatch):
    """The last batch is repeated whole, or fails between merging and the manifest; readers always find a whole state."""
    write = keyedtable.batch_writer(scratch, ["word"], fan_in=2)
    for number in range(stopped_at):
        write(batch(spark, number), number)

    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("the job ends here")
        patch.setattr(type(spark), "createDataFrame", stop)
        rows = spark.range(1).selectExpr(f"'{stopped_at % 7}' as word", f"{stopped_at}L as total")
        with pytest.raises(OSError):
            write(rows, stopped_at)
    assert latest(spark, scratch) == expected(range(stopped_at))
    for _ in range(3):
        write(batch(spark, stopped_at), stopped_at)
        assert latest(spark, scratch) == expected(range(stopped_at + 1))
    write(batch(spark, stopped_at + 1), stopped_at + 1)
    assert latest(spark, scratch) == expected(range(stopped_at + 2))


def test_a_new_stream_starts_the_table_again(spark, scratch):
    write = keyedtable.batch_writer(scratch, ["word"])
    for number in (0, 1, 2):
        write(batch(spark, number), number)
    with pytest.raises(ValueError, match="later batches"):
        write(batch(spark, 1), 1)
    write(batch(spark, 0), 0)
    assert latest(spark, scratch) == expected([0])
    assert len(glob.glob(f"{scratch}/manifest/slot=*")) == 2
