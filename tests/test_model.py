"""Return-risk model: probabilities in range and better than chance on held-out lines."""

from saleslens import jobs
from saleslens.operators import model

from .conftest import data_dir


def test_return_risk_scores_every_line(spark):
    d = data_dir("sf0.01")
    scored = jobs.return_risk_model(spark, d)
    n = jobs.dedup_lines(spark, d).count()
    assert scored.count() == n
    lo, hi = scored.selectExpr("min(return_probability)", "max(return_probability)").first()
    assert 0.0 <= lo <= hi <= 1.0
    assert model.held_out_auc(scored) > 0.5
