"""Names and constants shared by the jobs."""

# The eight measurements, in the order the study uses them (feature order,
# removal tie order and the order of the sequential outlier fences).
MEASUREMENTS = [
    "ammonia",
    "bod",
    "dissolved_oxygen",
    "orthophosphate",
    "ph",
    "temperature",
    "nitrogen",
    "nitrate",
]

TARGET = "score"

# Quality classes in the alphabetical order used by the saved classifiers'
# probability vectors and by the label dictionary.
CLASS_ORDER = ["Excellent", "Fair", "Good", "Marginal", "Poor"]

# Accepted waterbody types, in their output spelling.
WATERBODY_TYPES = ["River", "Lake", "Coastal", "Transitional"]

# Region name to the two-letter country code of the place-name table.
REGION_COUNTRY = {
    "ireland": "IE",
    "england": "GB",
    "usa": "US",
    "canada": "CA",
    "china": "CN",
}

# Measurements whose guideline failure is a low value rather than a high one.
LOW_IS_BAD = ["dissolved_oxygen", "ph"]

SEED = 42
TEMPORAL_CUTOFF = "2018-01-01"
