"""People behind several spellings of one email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def person_email(email: Column) -> Column:
    """The form that all spellings of an email share: no surrounding spaces, letters in lower case."""
    return F.lower(F.trim(email))


def merge_user_identities(accounts: DataFrame, seats: DataFrame, races: DataFrame) -> DataFrame:
    """One row per person: their spellings, their account, and the races of all spellings together.

    ``accounts``: (user_id, email, created_at); ``seats``: the roster table; ``races``: user-races with email,
    is_winner, race_time_seconds and tzf_pct. The account is the one created first, then the lowest id.
    Blank emails belong to nobody. Every table is reduced to one row per exact email before it is
    shuffled by person, so a frequent player's races never gather in one task.
    """
    spellings = accounts.select("email").unionByName(seats.select("email")).distinct()
    per_email = races.groupBy("email").agg(
        F.count("*").alias("races"),
        F.count_if("is_winner").alias("wins"),
        F.min(F.when(F.col("race_time_seconds") != 0, F.col("race_time_seconds"))).alias("best_time"),
        F.max(F.when(F.col("tzf_pct") > 0, F.col("tzf_pct"))).alias("best_tzf"),
    )
    first = accounts.groupBy("email").agg(F.min(F.struct("created_at", "user_id")).alias("account"))
    people = spellings.join(first, "email", "left").join(per_email, "email", "left").withColumn("person_email", person_email(F.col("email")))
    return people.where("person_email != ''").groupBy("person_email").agg(
        F.array_sort(F.collect_list("email")).alias("emails"),
        F.min("account")["user_id"].alias("user_id"),
        F.coalesce(F.sum("races"), F.lit(0)).alias("total_races"),
        F.coalesce(F.sum("wins"), F.lit(0)).alias("total_wins"),
        F.min("best_time").alias("best_time_seconds"),
        F.max("best_tzf").alias("best_tzf"),
    )


def folded_accounts(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """(from_user_id, from_email, into_user_id, person_email) of every account that is not its person's own."""
    own = people.where("user_id is not null").select("person_email", F.col("user_id").alias("into_user_id"))
    found = accounts.withColumn("person_email", person_email(F.col("email"))).join(own, "person_email")
    return found.where("user_id != into_user_id").select(
        F.col("user_id").alias("from_user_id"), F.col("email").alias("from_email"), "into_user_id", "person_email"
    )
