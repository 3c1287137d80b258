"""The batch jobs. Each takes a session and a folder of input tables, and returns a DataFrame."""

from millwright.analytics import (
    compressors,
    coverage,
    estimates,
    fleet,
    history,
    incidents,
    machines,
    pumps,
    repairs,
)
from millwright.landing import labels, profiles
from millwright.models import (
    air_leaks,
    baselines,
    failure_modes,
    lifetimes,
    operating_modes,
    pump_boundary,
    truck_wear,
    unified_failures,
    usage_patterns,
)
from millwright.plans import (
    consolidation,
    dimensions,
    exports,
    incremental,
    migration,
    retrieval,
    table_loads,
    upkeep,
    verification,
)
from millwright.quality import compressors as compressor_quality
from millwright.quality import constraints, reconciliation
from millwright.quality import trucks as truck_quality

JOBS_BY_TOPIC = {
    "Landing files": (
        profiles.profile_landing_files,
        profiles.preview_files,
        profiles.profile_column_types,
        profiles.header_drift,
        profiles.profile_type_counts,
        labels.label_landing_readouts,
    ),
    "Warehouse": (
        dimensions.create_warehouse,
        dimensions.register_equipment,
        dimensions.resolve_equipment_keys,
        dimensions.extend_calendar,
        table_loads.load_machine_cycles,
        table_loads.load_truck_readouts,
        table_loads.load_compressor_readings,
        table_loads.load_pump_readings,
        table_loads.load_all_sources,
        table_loads.load_truck_prefix,
        table_loads.load_trucks_with_legacy_labels,
        consolidation.consolidate_readings,
        consolidation.append_to_history,
        incremental.resume_interrupted_load,
        incremental.insert_new_cycles,
        incremental.upsert_incident_reports,
        incremental.relabel_late_incidents,
        verification.verify_warehouse,
        upkeep.write_clustered_history,
        upkeep.export_to_database,
        upkeep.reset_warehouse,
        dimensions.describe_calendar,
        migration.migrate_legacy_warehouse,
        retrieval.filter_warehouse_facts,
        exports.export_warehouse,
    ),
    "Data quality": (
        constraints.check_unique_keys,
        constraints.check_required_columns,
        constraints.check_foreign_keys,
        constraints.check_text_constraints,
        constraints.audit_warehouse,
        reconciliation.load_reconciliation,
        truck_quality.truck_label_audit,
        truck_quality.truck_sensor_profile,
        compressor_quality.compressor_gaps,
        compressor_quality.compressor_stuck_sensors,
    ),
    "Reports": (
        coverage.source_summary,
        machines.failure_rule_flags,
        machines.failure_rule_agreement,
        machines.failure_mode_counts,
        pumps.rank_sensor_deviation,
        pumps.pump_failure_episodes,
        pumps.pump_sensor_correlations,
        pumps.pump_outliers,
        history.sensor_information_gain,
        history.failure_rate_by_shift,
        history.failure_type_report,
        history.equipment_reliability,
        estimates.approx_sensor_quantiles,
        estimates.approx_active_equipment,
        incidents.label_from_incidents,
        incidents.merge_incident_intervals,
        incidents.time_to_next_incident,
        incidents.incident_precursors,
        compressors.compressor_hourly_rollup,
        compressors.compressor_rolling_stats,
        compressors.compressor_load_cycles,
        compressors.compressor_resample,
        fleet.assemble_fleet,
        fleet.search_sensor_bags,
        fleet.truck_counter_rates,
        fleet.truck_histogram_drift,
        repairs.rank_truck_sensors,
        repairs.repair_rate_by_spec,
        repairs.truck_survival_curve,
    ),
    "Models": (
        operating_modes.cluster_compressor_modes,
        baselines.compressor_clipped_baseline,
        lifetimes.fit_truck_weibull,
        pump_boundary.fit_pump_logistic,
        usage_patterns.truck_usage_components,
        unified_failures.classify_unified_failures,
        unified_failures.explain_failure_predictions,
        failure_modes.classify_failure_modes,
        truck_wear.predict_truck_repair,
        truck_wear.predict_remaining_life,
        air_leaks.predict_air_leaks,
        air_leaks.compressor_anomaly_scores,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
