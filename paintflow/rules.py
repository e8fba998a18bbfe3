"""Plant-specific constants: identifiers, payload layouts, stations, flags and labels."""

PLANT_ZONE = "Asia/Shanghai"

# Id prefixes for valid bodies and for the series production subset.
BODY_PREFIX = "78"
PRODUCT_PREFIX = "782026"
# Length of the body id prefix used as the join key to project orders.
PIN_LENGTH = 13

# Sentinel values that PLCs report for a position with no body or no carrier.
EMPTY_VEHICLE_ID = "--------------"
EMPTY_CARRIER_IDS = ("", "0")

# Flag values treated as true, and the character ("black") that marks a black-roof inspection.
TRUE_FLAGS = ("1", "Y", "y", "T", "t")
BLACK_ROOF_MARKER = "黑"

# Read/write stations monitored for delayed bodies, and the paint shop's exit station.
CHECKPOINT_STATIONS = ("1J440RB", "K3IS140", "K2IS075", "K1IS135")
EXIT_STATION = "EX900"
# Entry station for each light tunnel.
TUNNEL_STATIONS = {1: "LT105", 2: "LT205", 3: "LT305"}

# Fixed-width fields of a PLC body value, as (1-based start position, width).
BODY_VALUE_LENGTH = 30
BODY_VALUE_FIELDS = {
    "vehicle_id": (1, 14),
    "body_type": (15, 5),
    "color_code": (20, 4),
    "platform_code": (24, 3),
    "black_roof_flag": (27, 1),
    "rework_flag": (28, 1),
    "reserved_1": (29, 1),
    "reserved_2": (30, 1),
}

# Fixed-width fields of a station telegram. Shorter telegrams contain no attributes.
TELEGRAM_LENGTH = 140
TELEGRAM_FIELDS = {
    "body_type": (45, 5),
    "platform_code": (51, 3),
    "color_code": (59, 4),
    "black_roof_flag": (137, 1),
    "rework_flag": (139, 1),
    "reserved_1": (138, 1),
    "reserved_2": (140, 1),
}

# Body zone covered by each camera station in a light tunnel.
BODY_ZONES = {1: "right_side", 2: "left_side", 3: "roof", 4: "bonnet", 5: "tailgate"}
ROOF_STATION = 3

# Display labels for shop-floor users.
ENTITY_LABELS = {
    "project_vehicle": "项目车",
    "product_vehicle": "产品车(量产车)",
    "abnormal_vehicle": "异常车",
}
ABNORMAL_REASONS = {
    "empty_vehicle_id_with_carrier": "carrier_id 非 0，但 vehicle_id 为 --------------。",
    "blank_vehicle_id_with_carrier": "carrier_id 非 0，但 vehicle_id 为空。",
    "non_product_prefix": "carrier_id 非 0，但 vehicle_id 前缀不是 782026 且无项目车编号。",
}
UNDEFINED_CODE_LABELS = {
    "body": "未定义车型-",
    "color": "未定义颜色-",
    "platform": "未定义平台-",
}
PASSED_LABEL = "合格"
FAILED_LABEL = "不合格"

# Device defaults, applied when a config field is missing or when the config is converted.
DEFAULT_DEVICE_TYPE = "advise"
UNASSIGNED_AREA = "待填充"
DEFAULT_CARRIER_TYPE = "Topcoat Skid"

# Partitioning of stored tables. A batch rewrites only the partitions it touches. Bodies are
# partitioned by an id prefix of this length (10,000 serials per partition), other vehicle ids by
# hash, and inspections and positions by id ranges of these sizes. Set these values before a
# store's initial load.
BODY_RANGE_DIGITS = 9
MISREAD_ID_PARTITIONS = 2
INSPECTION_RANGE_IDS = 2**17
POSITION_RANGE_IDS = 2**16
