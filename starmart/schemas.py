"""Declared schemas: source tables as the jobs require them, and staging outputs.

Source schemas list only the columns a job reads; a table may carry more. Ids are
64-bit. Timestamps are instants (``TimestampType``); a ``TIMESTAMP_NTZ`` column is
read as a UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {"bigint": T.LongType(), "int": T.IntegerType(), "boolean": T.BooleanType(),
           "string": T.StringType(), "timestamp": T.TimestampType(), "date": T.DateType(),
           "double": T.DoubleType()}
# One body or hand: its landmarks in order, as shares of the picture's width and height.
_LANDMARKS = T.ArrayType(T.StructType([T.StructField(c, T.DoubleType()) for c in "xyz"]))
_SIMPLE |= {
    "landmarks": _LANDMARKS,
    "hands": T.ArrayType(_LANDMARKS),
    "targets": T.ArrayType(T.StructType([T.StructField("target_id", T.LongType()),
                                         T.StructField("x", T.IntegerType()),
                                         T.StructField("y", T.IntegerType())])),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def struct_of(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type"``; types are the simple ones used here.

    Works without a running session, unlike ``StructType.fromDDL``.
    """
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(spec + ","):
        depth += (ch == "(") - (ch == ")")
        if ch == "," and depth == 0:
            name, kind = spec[start:i].strip().split(" ", 1)
            fields.append(T.StructField(name, _type(kind.strip()), True))
            start = i + 1
    return T.StructType(fields)


_struct = struct_of


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "users": _struct("id bigint, is_admin boolean, is_anonymous boolean, created_at timestamp"),
    "user_info": _struct(
        "user_id bigint, age_range string, learning_level string, gender string, "
        "reason string, area string, district string"),
    "products": _struct("id bigint, name string"),
    "order_history": _struct("id bigint, user_id bigint, pay_date timestamp"),
    "order_details": _struct(
        "order_history_id bigint, product_id bigint, order_size decimal(6,3), "
        "unit_price decimal(8,2), order_quantity int"),
    "product_views": _struct("product_id bigint, user_id bigint, view_begin timestamp"),
    "product_likes": _struct("product_id bigint, user_id bigint, like_at timestamp"),
    "posts": _struct(
        "id bigint, user_id bigint, title string, event_date string, event_time string, "
        "event_location string, description string, is_event boolean, created_at timestamp"),
    "tags": _struct("id bigint, tag string"),
    "post_tags": _struct("post_id bigint, tag_id bigint"),
    "post_views": _struct("post_id bigint, view_by_user_id bigint, view_begin timestamp"),
    "post_likes": _struct("post_id bigint, like_by_user_id bigint, like_at timestamp"),
    "login_records": _struct("user_id bigint, login_at timestamp"),
    "players": _struct(
        "id bigint, username string, player_name string, photo_name string, "
        "created_at timestamp, updated_at timestamp"),
    "score_submissions": _struct(
        "seq bigint, ts timestamp, users_id bigint, game string, raw_point string"),
    "hand_frames": _struct(
        "seq bigint, session_id bigint, frame_no bigint, ts timestamp, submission_seq bigint, "
        "game string, mode string, hands hands, targets targets"),
    "pose_frames": _struct(
        "seq bigint, session_id bigint, frame_no bigint, ts timestamp, submission_seq bigint, "
        "zone_id bigint, landmarks landmarks"),
}

# Column groups shared by the staging tables.
DAY = "full_day date, year int, month int, day int"
PRODUCT = "type string, size decimal(6,3)"
USER_FLAGS = "is_official boolean, is_anonymous boolean"
PROFILE = ("age_range string, learning_level string, gender string, reason string, "
           "area string, district string")
POST = ("title string, event_date string, event_time string, event_location string, "
        "description string, is_event boolean")

STAGING_SCHEMAS: dict[str, T.StructType] = {
    "staging_product_sales": _struct(
        f"{PRODUCT}, unit_price decimal(8,2), quantity int, {DAY}"),
    "staging_product_customer": _struct(
        f"{PRODUCT}, {DAY}, {USER_FLAGS}, {PROFILE}, original_user_id bigint"),
    "staging_product_view": _struct(
        f"{PRODUCT}, {DAY}, {USER_FLAGS}, {PROFILE}, original_user_id bigint"),
    "staging_product_like": _struct(
        f"{PRODUCT}, {DAY}, {USER_FLAGS}, {PROFILE}, original_user_id bigint"),
    "staging_post_create": _struct(
        f"{POST}, {DAY}, {USER_FLAGS}, {PROFILE}, original_user_id bigint, original_post_id bigint"),
    "staging_post_tag_user": _struct(
        f"tag string, {POST}, {DAY}, {USER_FLAGS}, {PROFILE}, "
        "original_user_id bigint, original_post_id bigint"),
    "staging_post_view": _struct(
        f"tag string, {POST}, {USER_FLAGS}, {PROFILE}, {DAY}, "
        "original_user_id bigint, original_post_id bigint"),
    "staging_post_like": _struct(
        f"tag string, {POST}, {USER_FLAGS}, {PROFILE}, {DAY}, "
        "original_user_id bigint, original_post_id bigint"),
    "staging_user_account_register": _struct(
        f"{USER_FLAGS}, {PROFILE}, {DAY}, original_user_id bigint"),
    "staging_user_account_login": _struct(
        f"{USER_FLAGS}, {PROFILE}, {DAY}, original_user_id bigint"),
}

STAGING_SUBJECTS: tuple[str, ...] = tuple(STAGING_SCHEMAS)

# Staged text columns a relational VARCHAR(255) column would refuse when longer.
LIMITED_TEXT = ("type", "age_range", "learning_level", "gender", "area", "district", "tag",
                "title", "event_date", "event_time", "event_location")
MAX_TEXT = 255
