"""Tests for scoring with a saved model and promoting a retrained one."""

import pytest

from reelscore.models.effects import EffectModel
from reelscore.queries import upkeep
from reelscore.sources.store import TableStore
from tests.odd_data import SECONDS_PER_DAY
from tests.support import assert_same_rows, to_utc_datetime, write_data_dir

HISTORY = [(1, 1, 1.0, 0), (2, 1, 2.0, 0), (1, 2, 4.0, 0), (2, 2, 5.0, 0)] * 5


@pytest.mark.parametrize(
    ("stars", "winner", "n"), [(5.0, "candidate", 21), (1.0, "current", 20)]
)
def test_promotes_model_with_lower_rmse_on_last_week(
    spark, store, tmp_path, stars, winner, n
):
    feed = [
        (1, 3, 3, 5.0, 0, to_utc_datetime(0)),
        (2, 3, 3, stars, 0, to_utc_datetime(7 * SECONDS_PER_DAY)),
    ] * 2
    data_dir = write_data_dir(tmp_path, ratings=HISTORY, rating_feed=feed)
    decision = upkeep.retrain_and_promote(spark, data_dir, output=store.root)
    expected = [("current", 20, 1, 1), ("candidate", 21, 1, 0)]
    assert_same_rows(
        decision.drop("rmse"), [(*row, row[0] == winner) for row in expected]
    )
    assert EffectModel.load(store.section("model")).n == n


def test_interrupted_promotion_preserves_previous_model(
    spark, store, tmp_path, monkeypatch
):
    upkeep.retrain_and_promote(
        spark, write_data_dir(tmp_path, ratings=HISTORY), output=store.root
    )
    expected = EffectModel.load(store.section("model")).stacked()
    original_publish = TableStore.publish

    def fail_on_summary_publish(self, name, rows):
        if self.path(name).endswith("/model/summary"):
            raise InterruptedError
        return original_publish(self, name, rows)

    monkeypatch.setattr(TableStore, "publish", fail_on_summary_publish)
    new_data_dir = write_data_dir(tmp_path / "later", ratings=HISTORY[:3])
    with pytest.raises(InterruptedError):
        upkeep.retrain_and_promote(spark, new_data_dir, output=store.root)
    assert_same_rows(EffectModel.load(store.section("model")).stacked(), expected)
