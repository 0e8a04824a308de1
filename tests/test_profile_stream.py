"""The streamed profile table counts every payment once, whatever is repeated, and needs no state beside it."""

import pyarrow.parquet as pq
import pytest

from shoplytics.streaming import profiles
from shoplytics.streaming.profiles import stream_user_profile_upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_batch_repeated_after_a_stop_counts_once(spark, sf0001, tmp_path, monkeypatch):
    out, checkpoint, write = str(tmp_path / "out"), tmp_path / "checkpoint", profiles.write_snapshot

    def stopped(rows, table):
        write(rows, table)
        raise RuntimeError("stopped before the batch was marked as done")

    with monkeypatch.context() as patched:
        patched.setattr(profiles, "write_snapshot", stopped)
        with pytest.raises(Exception, match="stopped before"):
            stream_user_profile_upsert(spark, sf0001, out, str(checkpoint))
    got = stream_user_profile_upsert(spark, sf0001, out, str(checkpoint))
    assert _rows(got) == _rows(stream_user_profile_upsert(spark, sf0001, str(tmp_path / "whole")))
    assert not (checkpoint / "state").exists()


def test_a_new_checkpoint_replaces_counts(spark, sf0001, tmp_path):
    land, out = tmp_path / "land", str(tmp_path / "out")
    (land / "user_pay.parquet").mkdir(parents=True)
    pq.write_table(pq.read_table(f"{sf0001}/shop_info.parquet"), land / "shop_info.parquet")
    pay = pq.read_table(f"{sf0001}/user_pay.parquet")
    for part, rows in enumerate((pay.slice(0, pay.num_rows // 2), pay.slice(pay.num_rows // 2))):
        pq.write_table(rows, land / "user_pay.parquet" / f"part-{part}.parquet")
        got = stream_user_profile_upsert(spark, str(land), out, str(tmp_path / f"checkpoint-{part}"))
    assert _rows(got) == _rows(stream_user_profile_upsert(spark, sf0001, str(tmp_path / "whole")))
