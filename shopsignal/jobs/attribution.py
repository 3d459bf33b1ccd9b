"""Attribute anonymous web requests to users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_DAY, elapsed, to_seconds
from shopsignal.operators.timeline import Timeline, running_max, nearest_non_null
from shopsignal.session import new_scratch_path
from shopsignal.sources.catalog import read_table
from shopsignal.sources.outputs import Table

ATTRIBUTION_SCHEMA = "seq bigint, user_id bigint, basis string, login_time bigint"


def attribute_requests(
    requests: DataFrame, logins: DataFrame, span: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each request with its attributed user and the attribution ``basis``.

    The basis is ``log`` if the request has a user id. Otherwise it depends on the successful logins
    from the same IP in the preceding ``span`` seconds: ``login`` for a single user, ``shared`` for
    multiple users and ``unknown`` for none. One ordered scan per IP finds the latest login and the
    latest change of user, avoiding a many-to-many join of a gateway's requests and logins.
    """
    parsed_id = F.when(
        F.col("user_id").rlike(r"\A[0-9]+\z"), F.col("user_id").try_cast("long")
    )
    time = F.col("event_time")
    user = F.col("user_id")
    is_request = F.col("is_request")
    parsed_requests = requests.select(
        "seq",
        parsed_id.alias("user_id"),
        "ip",
        to_seconds("event_time_ms").alias("event_time"),
    )
    has_ip_and_time = (F.col("ip") != "").eqNullSafe(True) & time.isNotNull()
    successful_logins = logins.filter(
        (F.col("event_type") == "success") & user.isNotNull() & has_ip_and_time
    )
    events = (
        parsed_requests.filter(user.isNull() & has_ip_and_time)
        .unionByName(successful_logins.select(*parsed_requests.columns))
        .withColumn("is_request", user.isNull())
    )
    login = F.col("login")
    timeline = (
        Timeline.of(events, ["ip"], ["event_time", "is_request", "seq"])
        .before(login=nearest_non_null(F.when(~is_request, F.struct(user, time))))
        .before(rival_time=running_max(F.when(login.user_id != user, login.event_time)))
    )
    basis = (
        F.when(elapsed("rival_time", time) < span, "shared")
        .when(elapsed(login.event_time, time) < span, "login")
        .otherwise("unknown")
    )
    matched_login = F.when(basis == "login", login)
    passthrough_requests = parsed_requests.filter(
        user.isNotNull() | ~has_ip_and_time
    ).select(
        "seq",
        user,
        F.when(user.isNotNull(), "log").otherwise("unknown").alias("basis"),
        F.lit(None).cast("long").alias("login_time"),
    )
    return passthrough_requests.union(
        timeline.rows.filter(is_request).select(
            "seq", matched_login.user_id, basis, matched_login.event_time
        )
    )


def run_attribution(
    spark: SparkSession, data_dir: str, output: str, *, span: int = SECONDS_PER_DAY
) -> DataFrame:
    """Attribute stored web requests to users and overwrite the ``requests`` table."""
    requests, logins = (
        read_table(spark, data_dir, f"{feed}_events") for feed in ("access", "login")
    )
    table = Table(spark, f"{output}/requests", ATTRIBUTION_SCHEMA)
    table.replace(attribute_requests(requests, logins, span))
    return table.read()


def attribute_web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each web request to its own user id or the only recent login user at its IP."""
    return run_attribution(spark, data_dir, new_scratch_path(spark, "attribution"))
