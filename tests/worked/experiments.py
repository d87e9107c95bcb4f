"""Worked examples for experiment queries. The two-sided p-value of z is erfc(|z| / sqrt(2))."""

from datetime import date
from itertools import count
from math import erfc, sqrt

from tests.made_up import order, make_valid_sources
from tests.worked import Example

_EXPOSURE_IDS = count()


def seen(variant: str | None, converted: int = 0, **overrides) -> dict:
    log_id = next(_EXPOSURE_IDS)
    defaults = {
        "log_id": log_id,
        "experiment_name": "e",
        "exposure_id": str(log_id),
        "exposed_at": "2024-01-01",
    }
    return {**defaults, "variant": variant, "converted": converted, **overrides}


def make_arm_exposures(
    control: int, treatment: int, users: int, **overrides
) -> list[dict]:
    """Build `users` exposures per arm, with `control` and `treatment` as the conversion counts."""
    conversions = {"control": control, "treatment": treatment}
    return [
        seen(arm, int(n < conversions[arm]), **overrides)
        for arm in conversions
        for n in range(users)
    ]


EXPOSURES_WITH_METRICS = [
    seen("control", 1, payment_value="100", delivery_days="2"),
    seen("control", 2, payment_value="-5", delivery_days="NaN"),
    seen("treatment", 1, payment_value=" 900 ", delivery_days="12"),
    seen("treatment", 1, payment_value="5000", delivery_days="2"),
]

_REDELIVERED_EXPOSURE = seen("control", exposure_id="x", customer_unique_id="u")

# After week 1, 5 of 10 users convert in each arm. After week 3, it is 5/20 vs. 15/20, so z = sqrt(10).
CUMULATIVE_EXPOSURES = [
    *make_arm_exposures(5, 5, 10),
    *make_arm_exposures(0, 10, 10, exposed_at="2024-01-15"),
]
_CUMULATIVE_P_VALUE = erfc(sqrt(5))

# With 50 users per arm and a pooled conversion rate of 0.5, z = 10 * lift.
_P1, _P2, _P24 = (erfc(z / sqrt(2)) for z in (0.4, 2.0, 2.4))

EXAMPLES = [
    Example(
        "variant_summary",
        {"exposures": EXPOSURES_WITH_METRICS},
        [("e", "control", 2, 1, 0.5, 50, 7), ("e", "treatment", 2, 2, 1, 950, 7)],
    ),
    Example(
        "outlier_profile",
        {"exposures": EXPOSURES_WITH_METRICS},
        [
            ("e", "control", "payment_value", 2, 0, 1, 0, 0, 0.5),
            ("e", "control", "freight_value", 2, 2, 0, 0, 1, 0),
            ("e", "control", "delivery_days", 2, 1, 0, 0, 0.5, 0),
            ("e", "treatment", "payment_value", 2, 0, 0, 1, 0, 0.5),
            ("e", "treatment", "freight_value", 2, 2, 0, 0, 1, 0),
            ("e", "treatment", "delivery_days", 2, 0, 0, 0, 0, 0),
        ],
    ),
    Example(
        "covariate_balance",
        {"exposures": EXPOSURES_WITH_METRICS},
        [
            ("e", "payment_value", 50, 950, 900 / sqrt(5000), True),
            ("e", "freight_value", 0, 0, None, None),
            ("e", "delivery_days", 7, 7, 0, False),
        ],
    ),
    Example(
        "exposure_audit",
        {
            "exposures": [
                *[_REDELIVERED_EXPOSURE] * 3,
                seen("treatment", exposure_id="x", customer_unique_id="u"),
                seen("control", exposure_id="y"),
                seen("Treatment", exposure_id="y"),
                seen(None, exposure_id=None),
                seen("control", experiment_name="sound"),
            ]
        },
        [("e", 2, 5, 1, 2, 2, 1, 1, "FAIL"), ("sound", 0, 1, 0, 0, 0, 0, 0, "PASS")],
    ),
    Example(
        "interim_looks",
        {
            "exposures": [
                *CUMULATIVE_EXPOSURES,
                *make_arm_exposures(0, 0, 1, experiment_name="other"),
            ]
        },
        [
            *(("e", look, 10, 10, 0, 0, 1, False, False) for look in (1, 2)),
            *(
                ("e", look, 20, 20, 0.5, sqrt(10), _CUMULATIVE_P_VALUE, True, look == 3)
                for look in range(3, 9)
            ),
        ],
        "experiment_name = 'e'",
    ),
    Example(
        "experiment_decision_panel",
        {"exposures": CUMULATIVE_EXPOSURES},
        [
            (
                "e",
                2,
                date(2024, 1, 15),
                "SHIP",
                0.5,
                _CUMULATIVE_P_VALUE,
                False,
                0.25,
                0.5,
            )
        ],
    ),
    Example(
        "aa_calibration",
        # A single row cannot be split. The two IDs get different arms for 47 seeds, with |z| at most sqrt(2).
        {
            "exposures": [
                seen("control", experiment_name="single"),
                seen("control", 1, exposure_id="a"),
                seen("control", 0, exposure_id="b"),
                seen("treatment", experiment_name="no control"),
            ]
        },
        [("single", 0, 0, 0, None), ("e", 47, 0, 0, 0)],
    ),
    Example(
        "sample_size_plan",
        # Sample size is 7.84888 * (0.25 + 0.515 * 0.485) / 0.015^2 = 17,434.1; traffic is two users per day.
        {
            "exposures": [
                *make_arm_exposures(1, 0, 2, customer_state="QB"),
                seen("treatment", exposed_at="2024-01-09"),
            ]
        },
        [("QB", 0.5, 17_435, 2, 17_435)],
    ),
    Example(
        "segment_lift_corrected",
        {
            "exposures": [
                *make_arm_exposures(19, 31, 50, customer_state="A"),
                *make_arm_exposures(30, 20, 50, customer_state="B"),
                *make_arm_exposures(24, 26, 50),
                seen("control", customer_state="one arm"),
            ]
        },
        [
            ("e", "A", 100, 0.24, _P24, 3 * _P24, 3 * _P24, True, True),
            ("e", "B", 100, -0.2, _P2, 2 * _P2, 1.5 * _P2, False, False),
            ("e", None, 100, 0.04, _P1, _P1, _P1, False, False),
        ],
    ),
    Example(
        "cuped_adjusted_lift",
        # Pre-experiment spend is 0, 12, 12, 12 and outcomes are 0, 1, 1, 0, so theta = 2 / 36. The
        # adjusted outcomes are 0 and 1/3 in control, and 1/3 and -2/3 in treatment.
        make_valid_sources(
            [
                order("a", "2024-01-01"),
                *(order(order_id, "2023-12-31") for order_id in "bcd"),
            ]
        )
        | {
            "exposures": [
                seen(arm, converted, customer_unique_id=f"u-{user}")
                for user, arm, converted in zip(
                    "abcd", ["control"] * 2 + ["treatment"] * 2, [0, 1, 1, 0]
                )
            ]
        },
        [("e", 1 / 18, 0, -1 / 3, sqrt(1 / 2), sqrt(1 / 36 + 1 / 4))],
    ),
    Example(
        "experiment_secondary_metrics",
        # User x is excluded for exposure to both arms. Of the rest, only c orders within the 720-hour window.
        make_valid_sources(
            [
                order("a", "2023-12-31"),
                order("b", "2024-01-31"),
                order("c", "2024-01-01"),
                order("x"),
            ]
        )
        | {
            "exposures": [
                *(seen("control", customer_unique_id=f"u-{user}") for user in "abx"),
                *(seen("treatment", customer_unique_id=f"u-{user}") for user in "ccdx"),
                seen("control"),
            ]
        },
        [
            ("e", "orders", 2, 2, 0, 0.5, 1, erfc(sqrt(0.5)), 2 * erfc(sqrt(0.5))),
            ("e", "revenue", 2, 2, 0, 6, 1, erfc(sqrt(0.5)), 2 * erfc(sqrt(0.5))),
            ("e", "late_orders", 2, 2, 0, 0, None, None, None),
        ],
    ),
]
