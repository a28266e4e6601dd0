"""Column names and declared schemas of the vegetation sample tables."""

KEY = "id"
SITE = "site_id"

TARGETS = ("x4_mean", "x11_mean", "x18_mean", "x26_mean", "x50_mean", "x3112_mean")
DEFAULT_TARGET = "x11_mean"

# Components of the feature names, in column order.
_CLIMATE_INDICES = ("bio1", "bio12", "bio13_bio14", "bio15", "bio4", "bio7")
_SOIL_PROPERTIES = (
    "bdod",
    "cec",
    "cfvo",
    "clay",
    "nitrogen",
    "ocd",
    "ocs",
    "phh2o",
    "sand",
    "silt",
    "soc",
)
_SOIL_DEPTHS = ("0_5", "5_15", "15_30", "30_60", "60_100", "100_200")
_CARBON_STOCK_DEPTHS = ("0_30",)
_REFLECTANCE_BANDS = range(1, 6)
_OPTICAL_DEPTH_BANDS = ("c", "ku", "x")
_MONTHS = range(1, 13)

FEATURES = (
    *(f"clim_{index}" for index in _CLIMATE_INDICES),
    *(
        f"soil_{soil_property}_{depth}cm"
        for soil_property in _SOIL_PROPERTIES
        for depth in (_CARBON_STOCK_DEPTHS if soil_property == "ocs" else _SOIL_DEPTHS)
    ),
    *(f"refl_b{band}_m{month:02d}" for month in _MONTHS for band in _REFLECTANCE_BANDS),
    *(f"vod_{band}_m{month:02d}" for band in _OPTICAL_DEPTH_BANDS for month in _MONTHS),
)
MEASUREMENTS = (*FEATURES, *TARGETS)

MEASUREMENT_FIELDS = ", ".join(f"{name} double" for name in MEASUREMENTS)

FEED_SCHEMA = (
    f"message_id bigint, {KEY} bigint, recorded_at timestamp, received_at timestamp, "
    f"{MEASUREMENT_FIELDS}, {SITE} bigint"
)
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
SHORTLIST_SCHEMA = "target_name string, list_place int, feature_name string"
TITLE_SCHEMA = "target_name string, title string"

# Ordering columns that determine the latest message for a sample.
MESSAGE_VERSION_COLUMNS = ("recorded_at", "message_id")
