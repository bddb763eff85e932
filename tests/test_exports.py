"""The BI export writes every table as CSV with a header and trains each model once."""

from __future__ import annotations

import shutil

from cardrisk.operators import models
from cardrisk.plans import monitoring, reports

TABLES = {
    "fraud_overview", "risk_segmentation", "top_suspicious_patterns", "sql_investigation_highlights",
    "ml_threshold_comparison", "ml_model_metrics", "ml_manual_review_comparison",
}


def test_export_writes_all_tables(spark, small_dir, tmp_path, monkeypatch):
    for name in ["transactions", "identity"]:
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    fitted, fit = [], models.fit

    def counted(kind, *args, **params):
        fitted.append(kind)
        return fit(kind, *args, **params)

    monkeypatch.setattr(models, "fit", counted)
    written = {r.table_name: r for r in monitoring.export_bi_tables(spark, str(tmp_path)).collect()}
    assert sorted(fitted) == [models.LOGREG, models.FOREST]
    assert set(written) == TABLES
    stored = {n: spark.read.option("header", True).csv(r.path) for n, r in written.items()}
    assert all(stored[n].count() == r.row_count > 0 for n, r in written.items())
    overview = reports.bi_fraud_overview(spark, small_dir).first()
    assert [float(v) for v in stored["fraud_overview"].first()] == [float(v) for v in overview]
