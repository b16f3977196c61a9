"""Input schemas for the streaming jobs. They cannot be inferred, because a stream may start before any file exists."""

TRACKS_SCHEMA = """
    record_id bigint, track_id bigint, vessel_id bigint, vessel_group string, start_time timestamp, end_time timestamp,
    length_m double, beam_m double, draft_m double, shape binary, source_file string, received_at timestamp"""

REPORTS_SCHEMA = """
    report_id bigint, vessel_id bigint, reported_at timestamp, lon double, lat double, received_at timestamp"""

CELLS_SCHEMA = "run_id bigint, tile_name string, vessel_group string, cell_row int, cell_col int, hits int"

TILE_LOG_SCHEMA = (
    "log_id bigint, run_id bigint, tile_name string, status string, logged_at timestamp"
)
