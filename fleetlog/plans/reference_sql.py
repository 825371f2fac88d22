"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each statement runs over views named after the input tables.  The tests
compare every job with its statement; jobs with ordered state, streams or
approximations are checked against brute-force versions instead.
"""

from __future__ import annotations

from fleetlog.operators import devices, distributions, energy, mailbox, metrics, presence, radio, sessions, signal, traffic
from fleetlog.sources import event_log, uplinks

REFERENCE_SQL: dict[str, str] = {
    "load_event_logs": event_log.LOAD_EVENT_LOGS_SQL,
    "event_log_quality_report": event_log.EVENT_LOG_QUALITY_REPORT_SQL,
    "select_ack_delays": metrics.SELECT_ACK_DELAYS_SQL,
    "message_type_counts": metrics.MESSAGE_TYPE_COUNTS_SQL,
    "roster_response_rate": metrics.ROSTER_RESPONSE_RATE_SQL,
    "delivery_rate": metrics.DELIVERY_RATE_SQL,
    "delivery_rate_by_sf": metrics.DELIVERY_RATE_BY_SF_SQL,
    "command_resolution_rate": metrics.COMMAND_RESOLUTION_RATE_SQL,
    "delay_summary": metrics.DELAY_SUMMARY_SQL,
    "delay_confidence_interval": metrics.DELAY_CONFIDENCE_INTERVAL_SQL,
    "delay_by_sf": metrics.DELAY_BY_SF_SQL,
    "experiment_report": metrics.EXPERIMENT_REPORT_SQL,
    "network_kpi_daily": metrics.NETWORK_KPI_DAILY_SQL,
    "clean_signal": signal.CLEAN_SIGNAL_SQL,
    "signal_quality": signal.SIGNAL_QUALITY_SQL,
    "signal_correlation": signal.SIGNAL_CORRELATION_SQL,
    "delay_histogram": distributions.DELAY_HISTOGRAM_SQL,
    "rssi_histogram": distributions.RSSI_HISTOGRAM_SQL,
    "delay_box_stats": distributions.DELAY_BOX_STATS_SQL,
    "command_deliveries_from_log": mailbox.COMMAND_DELIVERIES_FROM_LOG_SQL,
    "mailbox_depth_from_log": mailbox.MAILBOX_DEPTH_FROM_LOG_SQL,
    "mailbox_wait_stats": mailbox.MAILBOX_WAIT_STATS_SQL,
    "pending_commands": mailbox.PENDING_COMMANDS_SQL,
    "session_table": sessions.SESSION_TABLE_SQL,
    "session_outcomes": sessions.SESSION_OUTCOMES_SQL,
    "command_to_ack_delay": sessions.COMMAND_TO_ACK_DELAY_SQL,
    "discover_to_roster_latency": sessions.DISCOVER_TO_ROSTER_LATENCY_SQL,
    "battery_life_grid": energy.BATTERY_LIFE_GRID_SQL,
    "fleet_battery_life": energy.FLEET_BATTERY_LIFE_SQL,
    "observed_battery_life": energy.OBSERVED_BATTERY_LIFE_SQL,
    "latency_energy_tradeoff": energy.LATENCY_ENERGY_TRADEOFF_SQL,
    "roster_as_of": presence.ROSTER_AS_OF_SQL,
    "roster_accuracy": presence.ROSTER_ACCURACY_SQL,
    "device_airtime": radio.DEVICE_AIRTIME_SQL,
    "radio_frame_loss": radio.RADIO_FRAME_LOSS_SQL,
    "spreading_factor_advice": radio.SPREADING_FACTOR_ADVICE_SQL,
    "roster_check": presence.ROSTER_CHECK_SQL,
    "active_devices_per_minute": presence.ACTIVE_DEVICES_PER_MINUTE_SQL,
    "config_drift": devices.CONFIG_DRIFT_SQL,
    "roster_size_audit": sessions.ROSTER_SIZE_AUDIT_SQL,
    "device_last_seen": presence.DEVICE_LAST_SEEN_SQL,
    "presence_intervals": presence.PRESENCE_INTERVALS_SQL,
    "polling_intervals": presence.POLLING_INTERVALS_SQL,
    "hourly_uplink_traffic": traffic.HOURLY_UPLINK_TRAFFIC_SQL,
    "top_talkers": traffic.TOP_TALKERS_SQL,
    "duplicate_deliveries": traffic.DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": traffic.LATE_ARRIVALS_SQL,
    "device_addresses": devices.DEVICE_ADDRESSES_SQL,
    "unregistered_devices": devices.UNREGISTERED_DEVICES_SQL,
    "sf_mix": signal.SF_MIX_SQL,
    "per_device_signal": signal.PER_DEVICE_SIGNAL_SQL,
    "gateway_first_vs_best": signal.GATEWAY_FIRST_VS_BEST_SQL,
    "gateway_coverage": signal.GATEWAY_COVERAGE_SQL,
    "message_loss_report": mailbox.MESSAGE_LOSS_REPORT_SQL,
    "polling_condition_study": energy.POLLING_CONDITION_STUDY_SQL,
}
REFERENCE_SQL.update(uplinks.REFERENCE_SQL)
