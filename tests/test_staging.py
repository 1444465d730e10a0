from collections import Counter

from starmart.operators import staging as st
from tests.fixtures import shop


def _count(df, col):
    return Counter(r[col] for r in df.collect())


def test_sales_keeps_null_name_and_every_repeat(spark):
    out = st.staging_product_sales(shop(spark))
    # Order 999 is unknown; the rest join, repeats included.
    assert out.count() == 7
    assert _count(out, "type")[None] == 1
    assert out.filter("type = 'Mat' and quantity = 2").count() == 2


def test_customer_fills_text_and_follows_profiles(spark):
    out = st.staging_product_customer(shop(spark))
    # Buyer 9 and the NULL buyer drop; buyer 3 has two profiles.
    per_user = _count(out, "original_user_id")
    assert per_user == {1: 2, 2: 2, 3: 2}
    no_profile = out.filter("original_user_id = 2").collect()
    assert {r["type"] for r in no_profile} == {"others", "Mat"}
    assert all(r["district"] == "others" and r["age_range"] == "others" for r in no_profile)
    assert out.filter("original_user_id = 3 and learning_level = ''").count() == 1


def test_views_are_size_zero_and_drop_unknown_ids(spark):
    out = st.staging_product_view(shop(spark))
    # Unknown product 77 and the NULL viewer drop; viewer 3 has two profiles.
    assert out.count() == 5
    assert {str(r["size"]) for r in out.collect()} == {"0.000"}


def test_post_tags_fan_out_and_untagged_posts_drop(spark):
    src = shop(spark)
    assert st.staging_post_create(src).count() == 3  # author 3 twice, author 9 dropped
    tagged = st.staging_post_tag_user(src)
    # Post 1001 has three known tags and author 3 has two profiles.
    assert tagged.count() == 6
    assert set(_count(tagged, "tag")) == {"yoga", "Yoga", "run"}
    views = st.staging_post_view(src)
    # Only views of post 1001 by known viewers: viewer 2 (one profile), viewer 3 (two).
    assert views.count() == 3 * 1 + 3 * 2
    assert _count(views, "description") == {"others": 9}


def test_register_and_login(spark):
    src = shop(spark)
    assert st.staging_user_account_register(src).count() == 5
    logins = st.staging_user_account_login(src)
    # Two logins of user 1 on one day stay two rows; unknown user 5 drops.
    assert _count(logins, "original_user_id") == {1: 2, 2: 1}
