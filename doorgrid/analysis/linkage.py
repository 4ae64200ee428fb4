"""Address-based record linkage of the employer register to the person and family registers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from doorgrid.operators.gazetteer import DOOR
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.similar import trigram_similarity_join
from doorgrid.registers import ESTABLISHMENT, FAMILY, PERSON, Register
from doorgrid.storage.scratch import materialize


def count_colocated_entities(df: DataFrame) -> DataFrame:
    """Count the persons, families and other establishments at each establishment address.

    ``df`` has ``register``, ``id`` and match fields. Person and family ids are not in the output.
    """

    def count_entities(register: Register) -> Column:
        return count_if(col("register") == register.name)

    entities = materialize(df.select("register", "id", *DOOR).dropna().distinct())
    counts = (
        entities.groupBy(*DOOR)
        .agg(
            count_entities(PERSON).alias("n_persons"),
            count_entities(FAMILY).alias("n_families"),
            (count_entities(ESTABLISHMENT) - 1).alias("n_other_establishments"),
        )
        .filter(col("n_other_establishments") >= 0)
    )
    establishments = entities.filter(col("register") == ESTABLISHMENT.name)
    return lookup_join(
        establishments.select(col("id").alias("id_estab"), *DOOR), counts, DOOR
    )


def find_similar_street_lines(
    establishments: DataFrame, persons: DataFrame
) -> DataFrame:
    """Match employer and person street lines by trigram similarity within each municipality."""
    blocking_keys = ["estado", "municipio"]
    left, right = (
        materialize(df.select(*blocking_keys, "logr_completo").distinct()).dropna()
        for df in (establishments, persons)
    )
    pairs = trigram_similarity_join(left, right, blocking_keys, "logr_completo")
    return pairs.withColumnsRenamed(
        {"left": "establishment_line", "right": "person_line"}
    )
