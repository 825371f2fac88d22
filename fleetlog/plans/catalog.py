"""Ready-made jobs: each function reads the fleet tables under ``tables_dir`` and returns one result.

Every job derives its inputs from the given tables with Spark: the typed
event log from ``server_log``, the valid frames from ``uplinks``, and the
registry dimensions from ``devices``, ``networks`` and ``power_profiles``.
Only the columns a job needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators import devices as dev
from fleetlog.operators import distributions as dist
from fleetlog.operators import derived_log, energy, mailbox, metrics, presence, radio, registry, server_state, sessions, signal, traffic
from fleetlog.session import stored
from fleetlog.sources import event_log, uplinks
from fleetlog.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str, number_rows: bool = False) -> DataFrame:
    return event_log.load_event_logs(read_table(spark, tables_dir, "server_log"), number_rows=number_rows)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uplinks")


def _frames(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return uplinks.valid_uplinks(_raw(spark, tables_dir), extra)


def _stored_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frames written once and read back, for jobs that use them several times: the envelopes are parsed once."""
    return stored(_frames(spark, tables_dir), "frames")


def _networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "networks")


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices")


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "power_profiles")


# Event log jobs --------------------------------------------------------------

def load_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder

    path = run_folder(spark, "event_log")
    event_log.write_event_log(_log(spark, tables_dir, number_rows=True), path)
    return event_log.read_event_log(spark, path)


def select_ack_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.select_ack_delays(_log(spark, tables_dir))


def delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.delay_summary(_log(spark, tables_dir))


def delay_confidence_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.delay_confidence_interval(_log(spark, tables_dir))


def delay_by_sf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.delay_by_sf(_log(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.delay_histogram(_log(spark, tables_dir))


def delay_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.delay_box_stats(_log(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.approx_delay_quantiles(_log(spark, tables_dir))


def message_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.message_type_counts(_log(spark, tables_dir))


def roster_response_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roster_response_rate(_log(spark, tables_dir))


def delivery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.delivery_rate(_log(spark, tables_dir))


def delivery_rate_by_sf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.delivery_rate_by_sf(_log(spark, tables_dir))


def command_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.command_resolution_rate(_log(spark, tables_dir))


def experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.experiment_report(_log(spark, tables_dir))


def network_kpi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.network_kpi_daily(_log(spark, tables_dir))


def clean_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.clean_signal(_log(spark, tables_dir))


def signal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.signal_quality(_log(spark, tables_dir))


def signal_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.signal_correlation(_log(spark, tables_dir))


def rssi_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.rssi_histogram(_log(spark, tables_dir))


def event_log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_log.event_log_quality_report(read_table(spark, tables_dir, "server_log"))


def command_deliveries_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailbox.command_deliveries(_log(spark, tables_dir))


def mailbox_depth_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailbox.mailbox_depth(_log(spark, tables_dir))


def mailbox_wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailbox.mailbox_wait_stats(_log(spark, tables_dir))


def pending_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailbox.pending_commands(_log(spark, tables_dir))


def message_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailbox.message_loss_report(_log(spark, tables_dir))


def session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_table(_log(spark, tables_dir))


def session_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_outcomes(_log(spark, tables_dir))


def command_to_ack_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.command_to_ack_delay(_log(spark, tables_dir))


def discover_to_roster_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.discover_to_roster_latency(_log(spark, tables_dir))


def replay_sessions_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.replay_sessions(_log(spark, tables_dir, number_rows=True))


def session_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_match_rate(_log(spark, tables_dir, number_rows=True))


def roster_size_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.roster_size_audit(_log(spark, tables_dir))


def command_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.operators import graph

    return graph.command_graph_components(_log(spark, tables_dir))


def latency_energy_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.latency_energy_tradeoff(_log(spark, tables_dir), _profiles(spark, tables_dir))


def polling_condition_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.polling_condition_study(_log(spark, tables_dir), _profiles(spark, tables_dir))


# Uplink jobs -------------------------------------------------------------------

def parse_uplinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uplinks.parse_uplinks(_raw(spark, tables_dir))


def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uplinks.decode_frames(uplinks.parse_uplinks(_raw(spark, tables_dir)))


def uplink_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder

    path = run_folder(spark, "quarantine")
    uplinks.write_quarantine(uplinks.uplink_rejects(_raw(spark, tables_dir)), path)
    return uplinks.read_quarantine(spark, path)


def valid_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frames(spark, tables_dir)


def device_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.device_addresses(_frames(spark, tables_dir))


def device_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.device_last_seen(_frames(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.duplicate_deliveries(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_arrivals(_raw(spark, tables_dir))


def hourly_uplink_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_uplink_traffic(_frames(spark, tables_dir))


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_talkers(_frames(spark, tables_dir))


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.unregistered_devices(_frames(spark, tables_dir), _devices(spark, tables_dir))


def config_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dev.config_drift(_frames(spark, tables_dir), _devices(spark, tables_dir))


def device_registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder

    raw = _raw(spark, tables_dir)
    status = dev.upsert_device_status(
        spark, run_folder(spark, "device_status"), raw, uplinks.valid_uplinks(raw), _devices(spark, tables_dir), _networks(spark, tables_dir)
    )
    return dev.device_status_view(status)


def presence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.presence_intervals(_frames(spark, tables_dir), _networks(spark, tables_dir))


def active_devices_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.active_devices_per_minute(_stored_frames(spark, tables_dir), _networks(spark, tables_dir))


def approx_active_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.approx_active_devices_daily(_frames(spark, tables_dir))


def polling_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.polling_intervals(_frames(spark, tables_dir))


def roster_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.roster_as_of(_stored_frames(spark, tables_dir), _networks(spark, tables_dir))


def roster_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.roster_check(_stored_frames(spark, tables_dir), _networks(spark, tables_dir))


def roster_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.roster_accuracy(_stored_frames(spark, tables_dir), _networks(spark, tables_dir))


def device_airtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return radio.device_airtime(_frames(spark, tables_dir, extra=["bandwidth_hz"]))


def radio_frame_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return radio.radio_frame_loss(uplinks.parse_uplinks(_raw(spark, tables_dir), extra=["f_cnt"]))


def per_device_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.per_device_signal(_frames(spark, tables_dir))


def gateway_first_vs_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.gateway_first_vs_best(_frames(spark, tables_dir, extra=["rx_metadata"]))


def gateway_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.gateway_coverage(_frames(spark, tables_dir, extra=["rx_metadata"]))


def sf_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal.sf_mix(_frames(spark, tables_dir))


# Energy jobs -------------------------------------------------------------------

def battery_life_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.battery_life_grid(_profiles(spark, tables_dir))


def fleet_battery_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_battery_life(_devices(spark, tables_dir), _profiles(spark, tables_dir))


def observed_battery_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.observed_battery_life(_frames(spark, tables_dir), _devices(spark, tables_dir), _profiles(spark, tables_dir))


def spreading_factor_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = _frames(spark, tables_dir, extra=["rx_metadata"])
    frames = frames.select("network_id", "device_id", "ts", "seq", "spreading_factor", radio.best_snr(F.col("rx_metadata")).alias("best_snr"))
    return radio.spreading_factor_advice(stored(frames, "frames-snr"), _devices(spark, tables_dir), _profiles(spark, tables_dir))


# Streaming and sink jobs ---------------------------------------------------------
# Each run writes under a fresh folder of the shared checkpoint root and returns
# the written result read back.

def ingest_uplinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder
    from fleetlog.sources.tables import table_path
    from fleetlog.streaming import ingest

    root = run_folder(spark, "ingest_uplinks")
    q = ingest.ingest_uplinks(
        spark, table_path(tables_dir, "uplinks"), f"{root}/frames", f"{root}/rejects", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return ingest.read_frames(spark, f"{root}/frames")


def presence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder
    from fleetlog.sources.tables import table_path
    from fleetlog.streaming import presence as live

    root = run_folder(spark, "presence_stream")
    q = live.presence_stream(
        spark, table_path(tables_dir, "uplinks"), _networks(spark, tables_dir), f"{root}/spells",
        f"{root}/frames", f"{root}/rejects", f"{root}/checkpoint",
    )
    q.awaitTermination()
    return live.read_spells(spark, f"{root}/spells").select(
        "network_id", "device_id", "spell_start", "last_uplink", "spell_end", "uplinks"
    )


def mailbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder
    from fleetlog.sources.tables import table_path
    from fleetlog.streaming import mailbox as live

    root = run_folder(spark, "mailbox_stream")
    q = live.mailbox_stream(
        spark, table_path(tables_dir, "uplinks"), _networks(spark, tables_dir), f"{root}/mailboxes",
        f"{root}/frames", f"{root}/rejects", f"{root}/checkpoint",
    )
    q.awaitTermination()
    return live.read_deliveries(spark, f"{root}/mailboxes")


def streaming_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.operators.metrics import REPORT_COLUMNS
    from fleetlog.session import run_folder
    from fleetlog.sources.tables import table_path
    from fleetlog.streaming import report

    root = run_folder(spark, "streaming_experiment_report")
    q = report.streaming_experiment_report(
        spark, table_path(tables_dir, "server_log"), f"{root}/lines", f"{root}/report", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return report.read_report(spark, f"{root}/report").select(*REPORT_COLUMNS)


def event_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder
    from fleetlog.sources.tables import table_path
    from fleetlog.streaming import event_log as live

    root = run_folder(spark, "event_log_stream")
    live.event_log_stream(spark, table_path(tables_dir, "server_log"), f"{root}/lines", f"{root}/log", f"{root}/checkpoint").awaitTermination()
    return live.read_streamed_log(spark, f"{root}/log")


def export_event_log_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlog.session import run_folder

    root = run_folder(spark, "export_event_log_csv")
    event_log.write_event_log_csv(_log(spark, tables_dir), root)
    return event_log.read_exported_csv(spark, root)


# Registry, roster and delivery jobs ------------------------------------------------

def _registry(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The frames and their stays in the registry, each worked out once for all that a job does with them."""
    frames = _stored_frames(spark, tables_dir)
    return frames, stored(registry.stays(frames, _networks(spark, tables_dir)), "registry-stays")


def registry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_spells(_stored_frames(spark, tables_dir), _networks(spark, tables_dir))


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames, kept = _registry(spark, tables_dir)
    found = registry.resolve_targets(frames, registry.spells_of(kept))
    return found.select("seq", "network_id", "ts", "sender_id", "target_address", "target_id", "candidates")


def _rosters(spark: SparkSession, tables_dir: str, frames: DataFrame, kept: DataFrame) -> DataFrame:
    # The uplinks get their place in the registry before they are paired with requests, as there are fewer of them than pairs.
    placed = registry.in_registry_order(frames.select("seq", "network_id", "device_id", "ts", "message_type"), kept, "device_id", "ts")
    requests = frames.filter(F.col("message_type") == "DISCOVER")
    return registry.build_rosters(presence.roster_as_of(placed, _networks(spark, tables_dir), requests, peer_columns=["entered"]))


def roster_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rosters(spark, tables_dir, *_registry(spark, tables_dir)).select("network_id", "request_seq", "roster")


def decode_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.decode_rosters(_rosters(spark, tables_dir, *_registry(spark, tables_dir)))


def _deliveries(frames: DataFrame, targets: DataFrame) -> DataFrame:
    commands = targets.join(frames.select("seq", "body"), "seq").select(
        "network_id", "ts", "seq", F.col("sender_id").alias("device_id"), F.col("target_id").alias("target_device_id"), "body")
    return mailbox.deliver_commands(frames, commands)


def uplink_command_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames, kept = _registry(spark, tables_dir)
    return _deliveries(frames, registry.resolve_targets(frames, registry.spells_of(kept))).drop("body")


def downlink_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames, kept = _registry(spark, tables_dir)
    deliveries = stored(_deliveries(frames, registry.resolve_targets(frames, registry.spells_of(kept))), "deliveries")
    return registry.downlink_outbox(_rosters(spark, tables_dir, frames, kept), deliveries)


def server_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = server_state.server_state(_stored_frames(spark, tables_dir), _networks(spark, tables_dir))
    return stored(state, "server-state").select(*server_state.SNAPSHOT_COLUMNS)


def to_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames, kept = _registry(spark, tables_dir)
    targets = stored(registry.resolve_targets(frames, registry.spells_of(kept)), "command-targets")
    rosters = presence.roster_check(frames, _networks(spark, tables_dir))
    return derived_log.to_event_log(frames, targets, _deliveries(frames, targets), rosters)
