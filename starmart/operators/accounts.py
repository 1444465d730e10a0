"""Game accounts: lookups, sign-up checks and bulk sign-ups.

A sign-up request carries an email (``username``), a player name and a
password. Both the email and the player name are unique among accounts. A
batch of requests is applied in arrival order (``seq``); the first matching
refusal wins:

1. a field is missing or empty: ``missing_fields``;
2. both the email and the name are taken: ``email_and_name_taken``;
3. the email is taken: ``email_taken``;
4. the name is taken: ``name_taken``;
5. otherwise the account is created: ``accepted``.

"Taken" means held by an existing account or by an earlier accepted request.
Passwords are checked for presence only and never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.arrival import first_come

# The sign-up form's email pattern, written with \z (end of input, as in the
# browser) and with its repeated final group as the equivalent {2,}.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.\-]+@([a-zA-Z0-9\-]+\.)+[a-zA-Z0-9]{2,}\z"
MIN_PASSWORD = 4

# What the server answers for each status.
MESSAGES = {
    "missing_fields": "please enter all fields",
    "email_and_name_taken": "Email and player name already exist",
    "email_taken": "Email already exists",
    "name_taken": "Player name already exists",
    "accepted": None,
}


def account_lookup(players: DataFrame, keys: DataFrame, by: str = "username",
                   key_col: str = "key") -> DataFrame:
    """Accounts whose ``by`` column (username, player_name or id) equals a non-NULL key.

    Exact, case-sensitive matching; an account matched by several keys appears once.
    """
    key = F.col(key_col)
    if by == "id":
        key = key.try_cast("bigint")
    wanted = keys.select(key.alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    return (players.join(wanted, players[by] == wanted._key, "left_semi")
            .select("id", "username", "player_name"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def account_validate(requests: DataFrame) -> DataFrame:
    """The sign-up form's three checks per request: email pattern, name, password length."""
    email_ok = F.coalesce(F.col("username").rlike(EMAIL_PATTERN), F.lit(False))
    name_ok = ~_blank(F.col("player_name"))
    password_ok = F.coalesce(F.length("password") >= MIN_PASSWORD, F.lit(False))
    return requests.select("seq", "username", "player_name", email_ok.alias("email_ok"),
                           name_ok.alias("name_ok"), password_ok.alias("password_ok"))


def account_register(players: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(status per request, new accounts) for a batch of sign-up requests."""
    req = requests.select("seq", "username", "player_name", "password")
    missing = _blank(F.col("username")) | _blank(F.col("player_name")) | _blank(F.col("password"))
    emails = players.select(F.col("username").alias("_e")).distinct()
    names = players.select(F.col("player_name").alias("_n")).distinct()
    flagged = (req.join(emails, req.username == emails._e, "left")
               .join(names, req.player_name == names._n, "left")
               .select("seq", "username", "player_name", missing.alias("missing"),
                       F.col("_e").isNotNull().alias("email_exists"),
                       F.col("_n").isNotNull().alias("name_exists")))
    candidates = flagged.filter(~F.col("missing") & ~F.col("email_exists")
                                & ~F.col("name_exists")).select("seq", "username", "player_name")
    accepted = first_come(candidates, "username", "player_name")
    by_email = accepted.select(F.col("username").alias("_ae"), F.col("seq").alias("_seq_e"))
    by_name = accepted.select(F.col("player_name").alias("_an"), F.col("seq").alias("_seq_n"))
    joined = (flagged.join(by_email, flagged.username == by_email._ae, "left")
              .join(by_name, flagged.player_name == by_name._an, "left"))
    email_taken = F.col("email_exists") | F.coalesce(F.col("_seq_e") < F.col("seq"), F.lit(False))
    name_taken = F.col("name_exists") | F.coalesce(F.col("_seq_n") < F.col("seq"), F.lit(False))
    status = (F.when(F.col("missing"), "missing_fields")
              .when(email_taken & name_taken, "email_and_name_taken")
              .when(email_taken, "email_taken")
              .when(name_taken, "name_taken")
              .otherwise("accepted"))
    message = F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    statuses = (joined.select("seq", "username", "player_name", status.alias("status"))
                .withColumn("success", F.col("status") == "accepted")
                .withColumn("message", message[F.col("status")]))
    # New ids follow the highest existing id, spaced by arrival order.
    base = players.agg(F.max("id")).first()[0] or 0
    low = accepted.agg(F.min("seq")).first()[0] or 0
    new_players = accepted.select((F.lit(base - low + 1) + F.col("seq")).alias("id"),
                                  "username", "player_name")
    return statuses, new_players
