"""Declared schemas of the five raw tables.

Reading with a declared schema keeps types stable across files and skips the
inference scan. Column orders follow the stored files.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


INT, LONG, DOUBLE, STRING, FLOAT = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.FloatType()

# Policy feature columns in stored order; the suffix gives the role
# (_bin flag, _cat nominal code, other ints ordinal, doubles interval).
POLICY_FEATURES: list[tuple[str, T.DataType]] = [
    ("ps_ind_01", INT), ("ps_ind_02_cat", INT), ("ps_ind_03", INT), ("ps_ind_04_cat", INT),
    ("ps_ind_05_cat", INT), ("ps_ind_06_bin", INT), ("ps_ind_07_bin", INT), ("ps_ind_08_bin", INT),
    ("ps_ind_09_bin", INT), ("ps_ind_12_bin", INT), ("ps_ind_14", INT), ("ps_ind_15", INT),
    ("ps_ind_16_bin", INT), ("ps_ind_17_bin", INT), ("ps_ind_18_bin", INT),
    ("ps_reg_01", DOUBLE), ("ps_reg_02", DOUBLE), ("ps_reg_03", DOUBLE),
    ("ps_car_01_cat", INT), ("ps_car_02_cat", INT), ("ps_car_03_cat", INT), ("ps_car_04_cat", INT),
    ("ps_car_05_cat", INT), ("ps_car_06_cat", INT), ("ps_car_07_cat", INT), ("ps_car_08_cat", INT),
    ("ps_car_09_cat", INT), ("ps_car_10_cat", INT), ("ps_car_11_cat", INT), ("ps_car_11", INT),
    ("ps_car_12", DOUBLE), ("ps_car_13", DOUBLE), ("ps_car_14", DOUBLE), ("ps_car_15", DOUBLE),
    ("ps_calc_01", DOUBLE), ("ps_calc_02", DOUBLE), ("ps_calc_05", INT), ("ps_calc_09", INT),
    ("ps_calc_15_bin", INT), ("ps_calc_16_bin", INT),
]

POLICIES = _fields([("id", LONG), ("target", INT), ("quote_ts", T.TimestampType())] + POLICY_FEATURES)

PASSENGERS = _fields([
    ("passenger_id", LONG), ("survived", INT), ("pclass", INT), ("name", STRING), ("sex", STRING),
    ("age", DOUBLE), ("sibsp", INT), ("parch", INT), ("ticket", STRING), ("fare", DOUBLE),
    ("cabin", STRING), ("embarked", STRING),
])

_PERSON_INTS_A = ["parentesco1", "age", "male", "female", "escolari"]
_PERSON_INTS_B = ["v18q", "mobilephone"] + [f"instlevel{i}" for i in range(1, 10)]
_HOUSE_INTS = ["rooms", "bedrooms", "tamviv", "hhsize", "hogar_nin", "hogar_adul", "hogar_mayor", "qmobilephone"]
_HOUSE_FLAGS = (
    [f"epared{i}" for i in range(1, 4)] + [f"etecho{i}" for i in range(1, 4)] + [f"eviv{i}" for i in range(1, 4)]
    + ["public", "planpri", "noelec", "coopele", "sanitario1", "pisonotiene", "abastaguano", "cielorazo",
       "refrig", "computer", "television"]
    + [f"tipovivi{i}" for i in range(1, 6)] + [f"lugar{i}" for i in range(1, 7)] + ["area1", "area2"]
)

PERSONS = _fields(
    [("person_id", STRING), ("household_id", STRING), ("target", INT)]
    + [(c, INT) for c in _PERSON_INTS_A]
    + [("rez_esc", DOUBLE)]
    + [(c, INT) for c in _PERSON_INTS_B]
    + [("v18q1", DOUBLE), ("v2a1", DOUBLE)]
    + [(c, INT) for c in _HOUSE_INTS]
    + [("meaneduc", DOUBLE), ("overcrowding", DOUBLE), ("dependency", STRING), ("edjefe", STRING), ("edjefa", STRING)]
    + [(c, INT) for c in _HOUSE_FLAGS]
    + [("SQBage", DOUBLE), ("SQBescolari", DOUBLE), ("SQBmeaned", DOUBLE), ("agesq", DOUBLE)]
)

RADAR_SCANS = _fields([
    ("id", STRING), ("band_1", T.ArrayType(FLOAT)), ("band_2", T.ArrayType(FLOAT)),
    ("inc_angle", STRING), ("is_iceberg", INT),
])

PIXEL_COLUMNS = [f"pixel{i}" for i in range(784)]
PIXEL_IMAGES = _fields([("image_id", LONG), ("label", INT)] + [(c, INT) for c in PIXEL_COLUMNS])

SCHEMAS: dict[str, T.StructType] = {
    "policies": POLICIES,
    "passengers": PASSENGERS,
    "persons": PERSONS,
    "radar_scans": RADAR_SCANS,
    "pixel_images": PIXEL_IMAGES,
}

# Column groups of the policy table by role.
POLICY_COLUMNS = [n for n, _ in POLICY_FEATURES]
POLICY_BIN = [c for c in POLICY_COLUMNS if c.endswith("_bin")]
POLICY_CAT = [c for c in POLICY_COLUMNS if c.endswith("_cat")]
POLICY_INTERVAL = [n for n, t in POLICY_FEATURES if isinstance(t, T.DoubleType)]
POLICY_ORDINAL = [n for n, t in POLICY_FEATURES
                  if isinstance(t, T.IntegerType) and not n.endswith("_bin") and not n.endswith("_cat")]
