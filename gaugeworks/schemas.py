"""Input table names and schemas."""

# The rooms of a home (living room, bedroom, office, outdoors) and the quantities measured in each.
INDOOR_ROOMS = ("salon", "chambre", "bureau")
ROOMS = (*INDOOR_ROOMS, "exterieur")
QUANTITIES = ("temperature", "humidity", "air")

MEASURES = tuple(f"{quantity}_{room}" for room in ROOMS for quantity in QUANTITIES)
TEMPERATURES = tuple(f"temperature_{room}" for room in ROOMS)
HUMIDITIES = tuple(f"humidity_{room}" for room in ROOMS)
AIR_MEASURES = tuple(f"air_{room}" for room in ROOMS)

# Fields of sensor CSV records and sensor messages, in the order they are published.
SENSOR_FIELDS = ("timestamp", *MEASURES)
MEASURE_SCHEMA = ", ".join(f"{measure} FLOAT" for measure in MEASURES)

# Topic names for sensor readings and keyed messages.
SENSOR_TOPIC = "sensores"
KEYED_TOPIC = "test_topic"

# DDL schema of each input table.
TABLE_SCHEMAS = {
    "sensor_files": "file_id BIGINT, home_id BIGINT, file_path STRING, received_at TIMESTAMP_NTZ, csv_text STRING",
    "topic_messages": (
        "topic STRING, partition_id BIGINT, msg_offset BIGINT, appended_at TIMESTAMP_NTZ, "
        "home_id BIGINT, msg_key STRING, msg_value STRING"
    ),
    "sensor_readings": (
        f"reading_id BIGINT, home_id BIGINT, ts TIMESTAMP_NTZ, {MEASURE_SCHEMA}, landed_at TIMESTAMP_NTZ"
    ),
    "metric_samples": (
        "container_name STRING, metric STRING, host STRING, cgroup STRING, cpu STRING, "
        "ts TIMESTAMP_NTZ, sample_value DOUBLE"
    ),
    "metric_requests": (
        "request_id BIGINT, usage_kind STRING, is_instant BOOLEAN, asked_at TIMESTAMP_NTZ, "
        "range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ, step_text STRING"
    ),
    "api_requests": "request_id BIGINT, url STRING, requested_at TIMESTAMP_NTZ",
    "api_responses": "url STRING, call_no INT, elapsed_ms INT, http_status INT, body_text STRING",
    "downloads": "download_id BIGINT, uri STRING, fetched_at TIMESTAMP_NTZ, http_status INT, payload BINARY",
    "text_writes": "write_id BIGINT, file_path STRING, written_at TIMESTAMP_NTZ, file_text STRING",
    "shop_users": "user_id BIGINT, nombre STRING, email STRING, batch_no INT",
    "customer_addresses": "customer_name STRING, address STRING",
}
