"""Entity resolution: find customer references likely to be one person, household or fraud ring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.functions.text import normal_code, null_if, phone_digits
from quotemill.models.structured import customers
from quotemill.operators.graph import connected_components
from quotemill.operators.joins import lookup
from quotemill.storage.scratch import materialize

_CONTACT_COLUMNS = ["postcode", "phone"]


def likely_duplicates(staged: DataFrame, customers_per_tile: int = 1000) -> DataFrame:
    """Find customer pairs with the same postcode and phone numbers differing by at most one digit.

    Matching runs on distinct (postcode, phone) contacts, and only matches are expanded to customer
    pairs. To handle skew, the customers of a high-frequency contact are hash-bucketed into tiles,
    and each pair of tiles is processed independently.
    """
    customer_contacts = materialize(
        customers(staged.where(filled("customer_ref")))
        .withColumn("postcode", null_if(normal_code("postcode"), ""))
        .select("customer_ref", "postcode", phone_digits("phone_number").alias("phone"))
    ).where(filled(*_CONTACT_COLUMNS))
    num_tiles = F.ceil(F.col("count") / customers_per_tile)
    contacts = (
        customer_contacts.groupBy(*_CONTACT_COLUMNS)
        .count()
        .withColumn("tiles", num_tiles)
    )
    members = (
        lookup(customer_contacts, contacts, _CONTACT_COLUMNS)
        .groupBy(
            *_CONTACT_COLUMNS, F.pmod(F.xxhash64("customer_ref"), "tiles").alias("tile")
        )
        .agg(F.collect_list("customer_ref").alias("customers"))
    )
    tile_pairs = _join_tile_members(
        _join_tile_members(_find_matching_contacts(contacts), "a", members),
        "b",
        members,
    )
    phones_differ = F.col("contact_a.phone") != F.col("contact_b.phone")
    # Set the partition count explicitly: tile pairs are small until exploded, so Spark must not
    # coalesce partitions by size.
    num_partitions = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tile_pairs.repartition(num_partitions)
        .withColumn("a", F.explode("customers_a"))
        .withColumn("b", F.explode("customers_b"))
        .where(phones_differ | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("customer_a"),
            F.greatest("a", "b").alias("customer_b"),
            "postcode",
            phones_differ.cast("int").alias("digits_differing"),
        )
    )


def phone_groups(staged: DataFrame) -> DataFrame:
    """Group customers into connected components linked by any phone number they have ever used.
    Return each customer with their component's minimum customer reference and size.
    """
    raw_phones = (
        staged.where(filled("customer_ref"))
        .select("customer_ref", "phone_number")
        .distinct()
    )
    phones = materialize(
        raw_phones.select("customer_ref", phone_digits("phone_number").alias("phone"))
    )
    # Link each phone's customers to its minimum customer_ref to avoid generating all pairs.
    hubs = (
        phones.groupBy("phone")
        .agg(
            F.min("customer_ref").alias("hub"),
            F.max("customer_ref").alias("other_user"),
        )
        .where(F.col("hub") < F.col("other_user"))
    )
    edges = (
        lookup(phones, hubs, ["phone"], "inner")
        .select("hub", "customer_ref")
        .toDF("a", "b")
    )
    non_root_members = connected_components(edges).toDF("customer_ref", "group_ref")
    group_sizes = non_root_members.groupBy("group_ref").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = (
        phones.select("customer_ref")
        .distinct()
        .join(non_root_members, "customer_ref", "left")
        .withColumn("group_ref", F.coalesce("group_ref", "customer_ref"))
    )
    return lookup(customer_groups, group_sizes, ["group_ref"]).fillna({"group_size": 1})


def _find_matching_contacts(contacts: DataFrame) -> DataFrame:
    """Return contact pairs that differ by one phone digit, plus a self-pair per shared contact.

    The blocking key is the postcode and the phone number with one position masked. That position
    has ten possible digits, so a block has at most ten contacts, and each pair is generated once.
    """
    contact = F.struct("phone", "tiles")
    shared_contacts = contacts.where(F.col("count") > 1)
    one_digit_apart = (
        contacts.withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.length("phone")))
        )
        .groupBy("postcode", F.overlay("phone", F.lit("_"), "position"))
        .agg(F.collect_list(contact).alias("alike"))
        .where(F.size("alike") > 1)
        .withColumn("contact_a", F.explode("alike"))
        .select("postcode", "contact_a", F.explode("alike").alias("contact_b"))
        .where(F.col("contact_a.phone") < F.col("contact_b.phone"))
    )
    return one_digit_apart.union(shared_contacts.select("postcode", contact, contact))


def _join_tile_members(pairs: DataFrame, side: str, members: DataFrame) -> DataFrame:
    """Explode each pair by the tiles of its ``side`` contact and join each tile's customers."""
    contact = F.col(f"contact_{side}")
    tile = F.explode(F.sequence(F.lit(0), contact["tiles"] - 1))
    exploded = pairs.withColumn("phone", contact["phone"]).withColumn("tile", tile)
    joined = lookup(exploded, members, [*_CONTACT_COLUMNS, "tile"], "inner")
    return joined.withColumnRenamed("customers", f"customers_{side}").drop(
        "phone", "tile"
    )
