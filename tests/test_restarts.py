"""Streams that stop between files end with the tables of one uninterrupted pass."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplytics.streaming import attribution, daily
from shoplytics.streaming.attribution import stream_views_before_payment
from shoplytics.streaming.daily import stream_shop_daily_payments
from shoplytics.streaming.profiles import stream_user_profile_upsert


def _rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def _land(source, folder, name, cuts, part):
    """Copies one slice of a table, in arrival order, as a file of its own."""
    table = pq.read_table(f"{source}/{name}.parquet").sort_by("landed_at")
    edges = [int(c * table.num_rows) for c in (0, *cuts, 1)]
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    if part + 1 < len(edges):
        pq.write_table(table.slice(edges[part], edges[part + 1] - edges[part]),
                       folder / f"{name}.parquet" / f"part-{part}.parquet")


@pytest.mark.parametrize("job", [
    stream_views_before_payment, stream_shop_daily_payments, stream_user_profile_upsert])
def test_a_stop_between_files_changes_nothing(spark, sf0001, tmp_path, job):
    land, out, checkpoint = tmp_path / "land", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    pq.write_table(pq.read_table(f"{sf0001}/shop_info.parquet"), _made(land) / "shop_info.parquet")
    # Payments and views land unevenly: one file of payments, then views in two.
    for part in range(3):
        _land(sf0001, land, "user_pay", (0.5,), part)
        _land(sf0001, land, "user_view", (0.2, 0.7), part)
        got = job(spark, str(land), out, checkpoint)
    assert _rows(got) == _rows(job(spark, sf0001, str(tmp_path / "whole")))


def _made(folder):
    folder.mkdir(parents=True, exist_ok=True)
    return folder


def test_profiles_start_with_payments_that_do_not_count(spark, sf0001, tmp_path):
    land = _made(tmp_path / "land")
    pq.write_table(pq.read_table(f"{sf0001}/shop_info.parquet"), land / "shop_info.parquet")
    table = pq.read_table(f"{sf0001}/user_pay.parquet").sort_by("landed_at")
    _made(land / "user_pay.parquet")
    pq.write_table(table.slice(table.num_rows - 5), land / "user_pay.parquet" / "late.parquet")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    assert stream_user_profile_upsert(spark, str(land), out, checkpoint).count() == 0
    pq.write_table(table.slice(0, table.num_rows - 5), land / "user_pay.parquet" / "rest.parquet")
    got = stream_user_profile_upsert(spark, str(land), out, checkpoint)
    assert _rows(got) == _rows(stream_user_profile_upsert(spark, sf0001, str(tmp_path / "whole")))


@pytest.mark.parametrize("job, closed", [(stream_views_before_payment, "positives"), (stream_shop_daily_payments, "daily")])
def test_a_new_checkpoint_goes_on_closing_days(spark, sf0001, tmp_path, job, closed):
    # Progress of the first checkpoint's batches must not stand for those of the second.
    land, out = _made(tmp_path / "land"), str(tmp_path / "out")
    for name in ("user_pay", "user_view"):
        _land(sf0001, land, name, (0.5,), 0)
    job(spark, str(land), out, str(tmp_path / "first"))
    for name in ("user_pay", "user_view"):
        _land(sf0001, land, name, (0.5,), 1)
    job(spark, str(land), out, str(tmp_path / "second"))
    job(spark, sf0001, str(tmp_path / "whole"))
    assert _rows(spark.read.parquet(f"{out}/{closed}")) == _rows(spark.read.parquet(str(tmp_path / "whole" / closed)))


@pytest.mark.parametrize("job, table, kept", [
    (stream_views_before_payment, "pay", "pairs"), (stream_shop_daily_payments, "rows", "counts")])
def test_what_is_closed_is_not_worked_out_again(spark, sf0001, tmp_path, monkeypatch, job, table, kept):
    # The last step of a run, after all batches, takes only rows that may still change.
    module, name = {"pairs": (attribution, "views_before_payment"), "counts": (daily, "_counted")}[kept]
    sizes, step = [], getattr(module, name)

    def sized(rows, *others):
        sizes.append(rows.count())
        return step(rows, *others)

    monkeypatch.setattr(module, name, sized)
    job(spark, sf0001, str(tmp_path / "out"))
    assert len(sizes) == 2 and sum(sizes) == spark.read.parquet(str(tmp_path / "out" / table)).count()
