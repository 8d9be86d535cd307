"""Registry of jobs available from the command line."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playrank.plans import (
    als_models,
    audits,
    baselines,
    catalogue,
    end_to_end,
    imports,
    list_reports,
    maintenance,
    neighbours,
    pairwise_models,
    preparation,
    serving,
)
from playrank.streaming import charts, intake, personal

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    imports.import_deliveries,
    imports.score_spark_ml_model,
    preparation.split_raw_listens,
    preparation.split_canonical_listens,
    preparation.prepare_ratings,
    preparation.temporal_holdout,
    preparation.partitioned_split_export,
    preparation.item_id_map,
    preparation.sparse_matrix_rows,
    preparation.ground_truth_sets,
    preparation.user_sample_for_dry_run,
    audits.input_profile,
    audits.user_activity,
    audits.user_recording_counts,
    audits.split_balance,
    audits.cold_start_report,
    audits.matrix_shape,
    audits.matrix_core_sizes,
    audits.approx_item_listeners,
    audits.approx_activity_quantiles,
    catalogue.track_key_audit,
    catalogue.canonical_coverage,
    catalogue.track_mapping_drift,
    catalogue.canonical_merge_groups,
    catalogue.link_recordings_by_name,
    catalogue.recording_identity_clusters,
    baselines.baseline_distinct_listeners,
    baselines.baseline_damped_tuned,
    baselines.item_stats,
    baselines.top_distinct_listeners,
    baselines.top_damped,
    baselines.damped_grid,
    baselines.raw_vs_canonical_baseline,
    baselines.yearly_backtest,
    baselines.own_history_baseline,
    baselines.top_recent_popularity,
    als_models.als_tune_and_test,
    als_models.als_fit_factors,
    als_models.als_recommendations,
    als_models.als_warm_refit,
    pairwise_models.pairwise_model_precision,
    pairwise_models.pairwise_model_tuning,
    serving.stored_model_lists,
    serving.stored_model_test_scores,
    serving.unheard_lists_with_fallback,
    serving.fold_in_users,
    serving.explain_recommendations,
    serving.stored_model_percentile_rank,
    serving.approx_stored_model_lists,
    serving.approx_similar_items,
    neighbours.colisten_neighbours,
    neighbours.neighbour_recommendations,
    neighbours.approx_similar_users,
    list_reports.list_scores_per_user,
    list_reports.list_precision_at_100,
    list_reports.list_metrics_by_cutoff,
    list_reports.list_scores_by_activity,
    list_reports.list_scores_on_unheard,
    list_reports.list_coverage_and_bias,
    list_reports.paired_model_difference,
    list_reports.bootstrap_map_interval,
    list_reports.blend_lists,
    end_to_end.compare_models,
    end_to_end.compare_factor_models,
    end_to_end.compare_tuned_models,
    end_to_end.listens_to_recommendations,
    maintenance.tracks_upsert,
    maintenance.item_id_map_extend,
    maintenance.ratings_merge,
    maintenance.ratings_restate_after_relink,
    intake.stream_canonical_ingest,
    intake.stream_ratings,
    intake.stream_input_health,
    charts.stream_top_items,
    charts.stream_weekly_charts,
    personal.stream_list_scores,
    personal.stream_refresh_recommendations,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
