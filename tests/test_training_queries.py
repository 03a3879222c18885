import pytest

from tapline.plans import models
from tests.conftest import  sf_dir


def test_backtest_beats_a_constant_guess_or_comes_close(spark):
    weeks = models.click_model_backtest(spark, sf_dir("sf0.01")).collect()
    assert weeks and len({w.anchor for w in weeks}) == len(weeks)
    tested = sum(w.test_rows for w in weeks)
    assert sum(w.auc * w.test_rows for w in weeks) / tested >= (0.5 if tested >= 10_000 else 0.45)
    assert all(0 < w.log_loss <= 1.1 * w.baseline_log_loss for w in weeks)
