"""Campus card configuration: transaction types, categories, features, subsidy tiers and cascade stages."""

from collections.abc import Mapping, Sequence

from tierforge.functions.sql_text import sql_literals
from tierforge.functions.stages import Stage, select_by_name
from tierforge.operators.profile import FeatureGroup, MoneyArithmetic, ProfileSpec
from tierforge.operators.ranking import RANKING_SUFFIX

# Raw transaction type values from the card system.
PURCHASE = "POS消费"
TRANSFER = "圈存转账"
COLLECTION = "支付领取"
CARD_OPENED = "卡片开户"
CARD_CLOSED = "卡片销户"
CARD_LOST = "卡挂失"
RECHARGE = "卡充值"
KNOWN_TXN_TYPES = (
    PURCHASE,
    TRANSFER,
    COLLECTION,
    CARD_OPENED,
    CARD_CLOSED,
    CARD_LOST,
    RECHARGE,
)

# Known purchase categories and their English names in feature columns. 其他 is a literal value, not a catch-all.
CATEGORIES = {
    "食堂": "canteen",
    "超市": "supermarket",
    "开水": "hot_water",
    "图书馆": "library",
    "洗衣房": "laundry",
    "文印中心": "print_centre",
    "淋浴": "shower",
    "教务处": "academic_office",
    "校车": "campus_bus",
    "校医院": "hospital",
    "其他": "other",
}
CANTEEN = "食堂"

# Bin counts for equal-width binning, from coarsest to finest.
BIN_COUNTS = (3, 6, 12, 24, 36, 72, 144, 288, 512, 1024, 10000)

# Expected number of students per subsidy tier in a typical cohort.
EXPECTED_COUNTS = {0: 9325, 1000: 741, 1500: 465, 2000: 354}
TIERS = tuple(EXPECTED_COUNTS)

# Each stage uses the feature columns whose names contain one of its patterns.
StagePatterns = Mapping[str, Sequence[str]]
STAGE_PATTERNS = {
    "0vsRest": (
        "pos",
        "balance",
        "payget",
        "recharge",
        "lost",
        "rank",
        "academy",
        "id",
        "_RANKING",
    ),
    "1vs23": ("pos", "balance", "rank", "academy"),
    "2vs3": ("pos", "balance", "rank", "academy"),
}

# Feature selection presets for comparing the default patterns with alternatives.
PATTERN_SETUPS = {
    "standard": STAGE_PATTERNS,
    "card_only": {
        "0vsRest": ("pos", "balance", "recharge"),
        "1vs23": ("pos", "balance"),
        "2vs3": ("pos",),
    },
    "score_only": dict.fromkeys(STAGE_PATTERNS, ("rank", "academy")),
}

IS_PURCHASE = f"txn_type = '{PURCHASE}'"
IS_KNOWN_CATEGORY = f"category IN ({sql_literals(CATEGORIES)})"

CARD_PROFILE = ProfileSpec(
    key="id",
    gate=f"txn_type IS NOT NULL AND {IS_KNOWN_CATEGORY}",
    arithmetic=MoneyArithmetic(),
    blocks=(
        *[
            FeatureGroup(
                f"{english_name}_pos",
                f"category = '{category}' AND {IS_PURCHASE}",
                "amount",
            )
            for category, english_name in CATEGORIES.items()
        ],
        FeatureGroup("all_pos", IS_PURCHASE, "amount"),
        FeatureGroup("transfer", f"txn_type = '{TRANSFER}'", "amount"),
        FeatureGroup("payget", f"txn_type = '{COLLECTION}'", "amount"),
        FeatureGroup("of_open_card", f"txn_type = '{CARD_OPENED}'", "amount", ("num",)),
        FeatureGroup(
            "of_close_card", f"txn_type = '{CARD_CLOSED}'", "amount", ("num",)
        ),
        FeatureGroup("of_lost_card", f"txn_type = '{CARD_LOST}'", "amount", ("num",)),
        FeatureGroup("account_recharge", f"txn_type = '{RECHARGE}'", "amount"),
        FeatureGroup(
            "diff_recharge",
            f"txn_type = '{RECHARGE}'",
            "diff",
            ("max", "min", "avg", "sum"),
            digits=19,
        ),
        FeatureGroup("balance", "true", "balance", ("max", "min", "avg")),
    ),
)

CARD_FEATURES = CARD_PROFILE.columns
SCORE_FEATURES = ("academy", "score_rank", "nstudent_of_academy", "rate_rank")
ID_FEATURES = tuple(f"id_{index}" for index in range(len(BIN_COUNTS)))
BASE_FEATURES = CARD_FEATURES + SCORE_FEATURES
RANKING_FEATURES = tuple(name + RANKING_SUFFIX for name in BASE_FEATURES)
FEATURE_FAMILIES = {
    "card": CARD_FEATURES,
    "score": SCORE_FEATURES,
    "id": ID_FEATURES,
    "ranking": RANKING_FEATURES,
}
MATRIX_FEATURES = BASE_FEATURES + ID_FEATURES + RANKING_FEATURES


def select_stage_inputs(patterns: Sequence[str]) -> tuple[str, ...]:
    """Return the feature matrix columns that match any of the patterns, treating ``id`` as a candidate too.

    Ranking columns are matched in upper case so that 'pos' selects the purchase features but not their ranks.
    """
    return select_by_name(
        ("id", *MATRIX_FEATURES),
        patterns,
        lambda name: name.upper() if name.endswith(RANKING_SUFFIX) else name,
    )


def build_stages(patterns: StagePatterns) -> tuple[Stage, ...]:
    """Build the cascade stages, overriding the default feature name patterns for the given stages."""
    if unknown_stages := sorted(set(patterns) - set(STAGE_PATTERNS)):
        raise ValueError(
            f"There is no stage {', '.join(unknown_stages)}; the stages are {', '.join(STAGE_PATTERNS)}."
        )
    merged_patterns = {**STAGE_PATTERNS, **patterns}
    stages = tuple(
        Stage(name, tier, select_stage_inputs(merged_patterns[name]))
        for tier, name in zip(TIERS, merged_patterns)
    )
    if stages_without_features := [stage.name for stage in stages if not stage.inputs]:
        raise ValueError(
            f"The patterns of {', '.join(stages_without_features)} select no feature."
        )
    return stages


STAGES = build_stages(STAGE_PATTERNS)
