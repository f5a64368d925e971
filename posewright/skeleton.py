"""The body model and the feature table schema derived from it."""

LANDMARK_COUNT = 33

# Index of each named joint in a 33-landmark pose.
JOINTS = {
    "nose": 0,
    "left_shoulder": 11,
    "right_shoulder": 12,
    "left_elbow": 13,
    "right_elbow": 14,
    "left_wrist": 15,
    "right_wrist": 16,
    "left_hip": 23,
    "right_hip": 24,
    "left_knee": 25,
    "right_knee": 26,
    "left_ankle": 27,
    "right_ankle": 28,
}

# Default class directories, in read order.
DEFAULT_CLASSES = ("tree", "warrior2", "goddess", "plank", "downdog")

# Minimum torso length that can be used for scale normalization.
MIN_TORSO = 1e-6
# Added to the denominator of every ratio to avoid division by zero when joints coincide.
RATIO_EPSILON = 1e-6

SIDES = ("left", "right")

# The middle joint of each triple is the vertex of the angle.
ANGLES = {
    f"angle_{side}_{triple[1]}": tuple(f"{side}_{joint}" for joint in triple)
    for triple in (
        ("shoulder", "elbow", "wrist"),
        ("elbow", "shoulder", "hip"),
        ("shoulder", "hip", "knee"),
        ("hip", "knee", "ankle"),
    )
    for side in SIDES
}

# Endpoints of each segment. "shoulder" and "hip" are the midpoints of the left and right joints.
SEGMENTS = {
    "shoulder_width": ("left_shoulder", "right_shoulder"),
    "hip_width": ("left_hip", "right_hip"),
    "torso_len": ("shoulder", "hip"),
    "left_upper_arm": ("left_shoulder", "left_elbow"),
    "left_lower_arm": ("left_elbow", "left_wrist"),
    "right_upper_arm": ("right_shoulder", "right_elbow"),
    "right_lower_arm": ("right_elbow", "right_wrist"),
    "left_thigh": ("left_hip", "left_knee"),
    "left_calf": ("left_knee", "left_ankle"),
    "right_thigh": ("right_hip", "right_knee"),
    "right_calf": ("right_knee", "right_ankle"),
}

# Numerator and denominator of each body proportion.
RATIOS = {
    "shoulder_hip_ratio": ("shoulder_width", "hip_width"),
    "left_arm_ratio": ("left_upper_arm", "left_lower_arm"),
    "right_arm_ratio": ("right_upper_arm", "right_lower_arm"),
    "left_leg_ratio": ("left_thigh", "left_calf"),
    "right_leg_ratio": ("right_thigh", "right_calf"),
}

# Feature table columns, in order: three sample identifiers, then 148 features.
IDENTITY_COLUMNS = ("filename", "filepath", "label")
LANDMARK_FIELDS = ("x", "y", "z", "vis")
LANDMARK_FEATURES = tuple(
    f"lm_{i}_{field}" for i in range(LANDMARK_COUNT) for field in LANDMARK_FIELDS
)
PROPORTION_FEATURES = ("shoulder_width", "hip_width", "torso_len", *RATIOS)
GEOMETRY_FEATURES = (*ANGLES, *PROPORTION_FEATURES)
FEATURES = (*LANDMARK_FEATURES, *GEOMETRY_FEATURES)

FEATURE_GROUPS = {
    "landmarks": LANDMARK_FEATURES,
    "angles": tuple(ANGLES),
    "proportions": PROPORTION_FEATURES,
    "all": FEATURES,
}
