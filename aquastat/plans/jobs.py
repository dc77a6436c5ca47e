"""Index of the named jobs, for command-line use: name -> (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from aquastat.plans import classifier_reports, distributions, ingestion, models, streams, preparation, profiles, series, stations

JOBS = {
    "dataset_profile": profiles.dataset_profile,
    "target_summary": profiles.target_summary,
    "waterbody_type_counts": profiles.waterbody_type_counts,
    "class_counts": profiles.class_counts,
    "station_count_summary": profiles.station_count_summary,
    "dense_stations": profiles.dense_stations,
    "top_dense_stations": profiles.top_dense_stations,
    "station_catalog": profiles.station_catalog,
    "station_timeline": profiles.station_timeline,
    "approx_measurement_quantiles": profiles.approx_measurement_quantiles,
    "approx_distinct_stations": profiles.approx_distinct_stations,
    "serial_correlation_report": series.serial_correlation_report,
    "autocorrelation_summary": series.autocorrelation_summary,
    "station_acf": series.station_acf,
    "monthly_score_trend": series.monthly_score_trend,
    "station_sequences": series.station_sequences,
    "variance_partition_report": series.variance_partition_report,
    "spearman_with_target": distributions.spearman_with_target,
    "tail_failure_rates": distributions.tail_failure_rates,
    "box_stats": distributions.box_stats,
    "score_histogram": distributions.score_histogram,
    "density_by_waterbody": distributions.density_by_waterbody,
    "kde_by_class": distributions.kde_by_class,
    "class_feature_profile": distributions.class_feature_profile,
    "random_split": preparation.random_split,
    "temporal_split": preparation.temporal_split,
    "ordered_tail_split": preparation.ordered_tail_split,
    "clean_and_split_samples": preparation.clean_and_split_samples,
    "rebalance_classes": preparation.rebalance_classes,
    "standard_scale": preparation.standard_scale,
    "minmax_scale": preparation.minmax_scale,
    "encode_labels": preparation.encode_labels,
    "pca_projection": preparation.pca_projection,
    "dedupe_station_coordinates": stations.dedupe_station_coordinates,
    "attach_coordinates": stations.attach_coordinates,
    "coordinate_coverage": stations.coordinate_coverage,
    "pending_stations": stations.pending_stations,
    "place_queries": stations.place_queries,
    "geocode_station_table": stations.geocode_station_table,
    "geocode_stations_incremental": stations.geocode_stations_incremental,
    "station_markers": stations.station_markers,
    "export_busy_stations": stations.export_busy_stations,
    "spatial_holdout_stations": stations.spatial_holdout_stations,
    "inverse_distance_weights": stations.inverse_distance_weights,
    "moran_scatter": stations.moran_scatter,
    "spatial_autocorrelation_report": stations.spatial_autocorrelation_report,
    "top_class_predictions": classifier_reports.top_class_predictions,
    "confusion_matrix": classifier_reports.confusion_matrix,
    "classification_report": classifier_reports.classification_report,
    "accuracy_and_loss": classifier_reports.accuracy_and_loss,
    "absent_class_predictions": classifier_reports.absent_class_predictions,
    "true_class_confidence": classifier_reports.true_class_confidence,
    "top_class_confidence": classifier_reports.top_class_confidence,
    "misclassification_targets": classifier_reports.misclassification_targets,
    "region_transfer_report": classifier_reports.region_transfer_report,
    "minority_class_report": classifier_reports.minority_class_report,
    "ingest_samples": ingestion.ingest_samples,
    "ingest_samples_incremental": ingestion.ingest_samples_incremental,
    "ingest_site_coords": ingestion.ingest_site_coords,
    "ingest_class_scores": ingestion.ingest_class_scores,
    "stream_daily_station_means": streams.stream_daily_station_means,
    "stream_station_catalog": streams.stream_station_catalog,
    "stream_class_score_accuracy": streams.stream_class_score_accuracy,
    "fit_linear_regression": models.fit_linear_regression,
    "fit_tree_regressor": models.fit_tree_regressor,
    "fit_forest_regressor": models.fit_forest_regressor,
    "fit_boosted_regressor": models.fit_boosted_regressor,
    "fit_mlp_regressor": models.fit_mlp_regressor,
    "fit_lstm_regressor": models.fit_lstm_regressor,
    "feature_importance_study": models.feature_importance_study,
    "feature_ablation_study": models.feature_ablation_study,
    "ablation_comparison": models.ablation_comparison,
    "neural_ablation_curves": models.neural_ablation_curves,
    "neural_training_histories": models.neural_training_histories,
    "model_leaderboard": models.model_leaderboard,
    "validation_study": models.validation_study,
    "train_and_save_regressor": models.train_and_save_regressor,
    "score_with_saved_regressor": models.score_with_saved_regressor,
    "ireland_regressor_study": models.ireland_regressor_study,
    "classify_region": models.classify_region,
    "cleaning_report": preparation.cleaning_report,
    "geocode_report": stations.geocode_report,
}
