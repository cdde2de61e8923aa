"""Apply the profile and ranking operators to a different schema: a web event log."""

from pyspark.sql import DataFrame, SparkSession

from tierforge.functions.sql_text import sql_literals
from tierforge.operators.profile import FeatureGroup, ProfileSpec, build_entity_profile
from tierforge.operators.ranking import with_dense_rank
from tierforge.session import checkpoint
from tierforge.sources.inputs import read_input

MEASURED_EVENTS = ("click", "view", "purchase")
COUNTED_EVENTS = ("signup", "error")

EVENT_PROFILE = ProfileSpec(
    key="user_id",
    gate=f"event_type IN ({sql_literals(MEASURED_EVENTS)})",
    blocks=(
        *[
            FeatureGroup(event_type, f"event_type = '{event_type}'", "value")
            for event_type in MEASURED_EVENTS
        ],
        *[
            FeatureGroup(event_type, f"event_type = '{event_type}'", "value", ("num",))
            for event_type in COUNTED_EVENTS
        ],
    ),
)


def event_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the finite absolute event values per active user, and rank users by their largest purchase."""
    events = (
        read_input(spark, data_dir, "events")
        .filter("user_id IS NOT NULL")
        .distinct()
        .selectExpr(
            "user_id",
            "event_type",
            "IF(abs(value) < double('Infinity'), abs(value), NULL) AS value",
        )
    )
    profiles = checkpoint(
        build_entity_profile(events, EVENT_PROFILE).selectExpr(
            "*", "coalesce(max_purchase, 0) AS largest"
        )
    )
    return with_dense_rank(profiles, [], ["largest"], "max_purchase_ranking").drop(
        "largest"
    )
