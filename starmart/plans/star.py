"""Declaration of the star schema: six shared dimensions and ten facts.

The ten staging subjects differ only in which dimensions they feed and which
columns their fact keeps, so one dimension routine and one fact routine run
from these declarations. A user's own star schema can be declared the same way.

Dimension ids are hashes of their natural keys (``starmart.functions.keys``), so
a fact resolves every dimension by projection, never by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.functions.keys import key_check, key_id
from starmart.operators.constraints import Rule

USER_SUBJECTS = ("staging_product_customer", "staging_product_view", "staging_product_like",
                 "staging_post_create", "staging_post_tag_user", "staging_post_view",
                 "staging_post_like", "staging_user_account_register",
                 "staging_user_account_login")
PRODUCT_SUBJECTS = ("staging_product_sales", "staging_product_customer",
                    "staging_product_view", "staging_product_like")
POST_SUBJECTS = ("staging_post_create", "staging_post_tag_user", "staging_post_view",
                 "staging_post_like")
TAG_SUBJECTS = ("staging_post_tag_user", "staging_post_view", "staging_post_like")
ALL_SUBJECTS = ("staging_product_sales",) + USER_SUBJECTS



def id_column_name(dim: str) -> str:
    """Name of the internal staged column with a row's key in dimension ``dim``."""
    return f"_{dim}_id"


def check_column_name(dim: str) -> str:
    """Name of the internal staged column that tells apart keys of equal hashes."""
    return f"_{dim}_check"


@dataclass(frozen=True)
class Dimension:
    """A dimension: the staged columns that make up its natural key, and its feeders."""

    name: str
    key: tuple[str, ...]
    subjects: tuple[str, ...]
    surrogate: bool = True
    #: Another dimension whose id is stored here as well, and the column for it.
    parent: tuple[str, str] | None = None

    @property
    def stored(self) -> dict[str, str]:
        """Stored columns, and the staged column each is taken from."""
        own = {k: k for k in self.key}
        return own | {self.parent[1]: id_column_name(self.parent[0])} if self.parent else own

    @property
    def hashed(self) -> list[str]:
        """The staged columns that are hashed to the row's key."""
        above = self.parent[0] if self.parent else None
        return [*self.key, *([id_column_name(above), check_column_name(above)] if above else [])]

    @property
    def columns(self) -> tuple[str, ...]:
        return (("id",) if self.surrogate else ()) + tuple(self.stored)


DIMENSIONS: dict[str, Dimension] = {d.name: d for d in (
    Dimension("dim_date", ("full_day", "year", "month", "day"), ALL_SUBJECTS, surrogate=False),
    Dimension("dim_product", ("type", "size"), PRODUCT_SUBJECTS),
    Dimension("dim_location", ("area", "district"), USER_SUBJECTS),
    Dimension("dim_post", ("original_post_id", "title", "event_date", "event_time",
                           "event_location", "description", "is_event"), POST_SUBJECTS),
    Dimension("dim_users", ("original_user_id", "is_official", "is_anonymous", "age_range",
                            "learning_level", "gender", "reason"), USER_SUBJECTS,
              parent=("dim_location", "location_id")),
    Dimension("dim_post_tag", ("tag",), TAG_SUBJECTS, parent=("dim_post", "post_id")),
)}

# Parents first: a child dimension's key holds its parent's.
DIMENSION_ORDER = tuple(DIMENSIONS)


def with_keys(df: DataFrame, *names: str) -> DataFrame:
    """Add the hashed keys of the named dimensions, and of their parents, where absent.

    A job that looks rows up by the million computes the keys of what it looks up once,
    before the join, and carries numbers from there on.
    """
    for name in names:
        dim = DIMENSIONS[name]
        if not dim.surrogate or id_column_name(name) in df.columns:
            continue
        if dim.parent:
            df = with_keys(df, dim.parent[0])
        df = df.withColumns({id_column_name(name): key_id(dim.hashed),
                             check_column_name(name): key_check(dim.hashed)})
    return df


def dimensions_of(subject: str) -> list[str]:
    return [name for name, dim in DIMENSIONS.items() if subject in dim.subjects]


@dataclass(frozen=True)
class Fact:
    """A fact table: its subject, and per column the staged column or dimension it holds."""

    name: str
    subject: str
    columns: tuple[tuple[str, str], ...]


FACTS: dict[str, Fact] = {f.name: f for f in (
    Fact("fact_product_sales", "staging_product_sales",
         (("product_id", "dim_product"), ("unit_price", "unit_price"), ("quantity", "quantity"),
          ("pay_date_id", "dim_date"))),
    Fact("fact_product_customer", "staging_product_customer",
         (("product_id", "dim_product"), ("pay_date_id", "dim_date"),
          ("customer_id", "dim_users"))),
    Fact("fact_product_view", "staging_product_view",
         (("product_id", "dim_product"), ("view_by_user_id", "dim_users"),
          ("view_date_id", "dim_date"))),
    Fact("fact_product_like", "staging_product_like",
         (("product_id", "dim_product"), ("like_by_user_id", "dim_users"),
          ("like_date_id", "dim_date"))),
    Fact("fact_post_create", "staging_post_create",
         (("post_id", "dim_post"), ("created_date_id", "dim_date"), ("user_id", "dim_users"))),
    Fact("fact_post_tag_user", "staging_post_tag_user",
         (("post_tag_id", "dim_post_tag"), ("created_date_id", "dim_date"),
          ("user_id", "dim_users"))),
    Fact("fact_post_view", "staging_post_view",
         (("post_tag_id", "dim_post_tag"), ("view_by_user_id", "dim_users"),
          ("view_date_id", "dim_date"))),
    Fact("fact_post_like", "staging_post_like",
         (("post_tag_id", "dim_post_tag"), ("like_by_user_id", "dim_users"),
          ("like_date_id", "dim_date"))),
    Fact("fact_user_account_register", "staging_user_account_register",
         (("user_id", "dim_users"), ("register_date_id", "dim_date"))),
    Fact("fact_user_account_login", "staging_user_account_login",
         (("user_id", "dim_users"), ("login_date_id", "dim_date"))),
)}

FACT_BY_SUBJECT: dict[str, Fact] = {f.subject: f for f in FACTS.values()}

WAREHOUSE_TABLES = DIMENSION_ORDER + tuple(FACTS)


def fact_source(held: str) -> str:
    """The staged column that a fact column is taken from."""
    if held not in DIMENSIONS:
        return held
    return id_column_name(held) if DIMENSIONS[held].surrogate else "full_day"


def warehouse_rules() -> list[Rule]:
    """The keys, references and number ranges that the warehouse's tables declare."""
    key = lambda table: "full_day" if table == "dim_date" else "id"
    rules = [Rule("pk", table, key(table), of_table=True) for table in WAREHOUSE_TABLES]
    for name, dim in DIMENSIONS.items():
        rules.append(Rule("unique", name, tuple(dim.stored), of_table=True))
        if dim.parent:
            rules.append(Rule("fk", name, dim.parent[1], (dim.parent[0], "id")))
    rules += [Rule("fk", fact.name, column, (held, key(held)))
              for fact in FACTS.values() for column, held in fact.columns if held in DIMENSIONS]
    return rules + [Rule("range", "dim_product", "size", limit="decimal(6,3)"),
                    Rule("range", "fact_product_sales", "unit_price", limit="decimal(8,2)")]
