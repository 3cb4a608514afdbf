"""Run one job from the command line, for example under spark-submit.

    spark-submit -m fxmart refresh_marts --root s3a://bucket/fx --out s3a://bucket/fx-out/volatility
    python -m fxmart load_day --root /data/fx --arg day=2025-03-12 --out /data/out/load_day

The job reads the tables under ``--root``. With ``--out`` its result is
written there as Parquet (the path must not exist yet); without it, the row
count is printed. ``--arg name=value`` passes keyword arguments such as
``day``, ``start``, ``end`` or ``cutoff``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fxmart.plans import accounts, analysis, anomaly_model, corrections, daily, documents, load, marts, reports
from fxmart.sources import tables
from fxmart.streaming import catch_up
from fxmart.streaming import marts as streaming_marts

JOBS = {
    "normalize_rates": load.normalize_rates_job,
    "load_day": load.load_day_job,
    "rates_upsert": load.rates_upsert_job,
    "refresh_marts": load.refresh_marts_job,
    "refresh_weekly": load.refresh_weekly_job,
    "refresh_range": load.refresh_range_job,
    "land_documents": load.land_documents_job,
    "raw_after_landing": load.raw_after_landing_job,
    "daily_chain": load.daily_chain_job,
    "daily_runs": daily.daily_runs_job,
    "load_report": daily.load_report_job,
    "weekly_rates": marts.weekly_rates_job,
    "weekly_rates_for": marts.weekly_rates_for_job,
    "monthly_rates": marts.monthly_rates_job,
    "latest_weekly_versions": marts.latest_weekly_versions_job,
    "weekly_append_versions": marts.weekly_append_versions_job,
    "volatility": marts.volatility_job,
    "volatility_increment": marts.volatility_increment_job,
    "volatility_level": marts.volatility_level_job,
    "volatility_level_history": marts.volatility_level_history_job,
    "incremental_replay": marts.incremental_replay_job,
    "volatility_ddl_shape": marts.volatility_ddl_shape_job,
    "daily_returns": marts.daily_returns_job,
    "series_gaps": marts.series_gaps_job,
    "largest_moves": marts.largest_moves_job,
    "cross_rates": marts.cross_rates_job,
    "feed_outliers": marts.feed_outliers_job,
    "rates_asof": marts.rates_asof_job,
    "anomaly_report": marts.anomaly_report_job,
    "approx_return_quantiles": marts.approx_return_quantiles_job,
    "learned_anomaly_model": anomaly_model.learned_anomaly_model_job,
    "return_correlations": analysis.return_correlations_job,
    "rate_dashboard": analysis.rate_dashboard_job,
    "converted_payments": analysis.converted_payments_job,
    "unbooked_payments": accounts.unbooked_payments_job,
    "month_end_revaluation": accounts.month_end_revaluation_job,
    "value_at_risk": accounts.value_at_risk_job,
    "rate_history": corrections.rate_history_job,
    "rates_as_known": corrections.rates_as_known_job,
    "volatility_correction": corrections.volatility_correction_job,
    "currency_dimension": reports.currency_dimension_job,
    "late_landings": reports.late_landings_job,
    "feed_day_quality": reports.feed_day_quality_job,
    "rejected_days": reports.rejected_days_job,
    "quarantine_quotes": reports.quarantine_quotes_job,
    "key_violations": reports.key_violations_job,
    "orphan_codes": reports.orphan_codes_job,
    "rates_integrity": reports.rates_integrity_job,
    "nominal_changes": reports.nominal_changes_job,
    "feed_coverage": reports.feed_coverage_job,
    "name_mismatches": reports.name_mismatches_job,
    "approx_feeds_per_code": reports.approx_feeds_per_code_job,
    "raw_day_range": tables.raw_day_range_job,
    "parse_rates_xml": documents.parse_rates_xml_job,
    "document_errors": documents.document_errors_job,
    "latest_fetches": documents.latest_fetches_job,
    "refetch_changes": documents.refetch_changes_job,
    "correction_diff": documents.correction_diff_job,
    "effective_dates": documents.effective_dates_job,
    "request_urls": documents.request_urls_job,
    "missing_days": documents.missing_days_job,
    "load_catch_up": catch_up.load_catch_up_job,
    "document_catch_up": catch_up.document_catch_up_job,
    "streaming_weekly": streaming_marts.streaming_weekly_job,
    "streaming_volatility": streaming_marts.streaming_volatility_job,
}


def parse_args(argv):
    parser = argparse.ArgumentParser(prog="fxmart", description="Run one fxmart job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--arg", action="append", default=[], help="keyword argument name=value")
    return parser.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    kwargs = dict(a.split("=", 1) for a in args.arg)
    spark = SparkSession.builder.appName(f"fxmart-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
