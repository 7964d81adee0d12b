"""Default population display names for models trained on the public 1000 Genomes panel."""

from pyspark.sql import DataFrame, SparkSession

from genoloom.datasets import SCHEMAS
from genoloom.plans.staging import create_local_dataframe

# Display names for the 26 population codes of 1000 Genomes phase 3.
DISPLAY_NAMES = {
    "ACB": "African Caribbean in Barbados",
    "ASW": "Americans of African Ancestry in SW USA",
    "BEB": "Bengali in Bangladesh",
    "CDX": "Chinese Dai in Xishuangbanna, China",
    "CEU": "Utah Residents (CEPH) with Northern and Western European Ancestry",
    "CHB": "Han Chinese in Beijing, China",
    "CHS": "Southern Han Chinese",
    "CLM": "Colombians from Medellin, Colombia",
    "ESN": "Esan in Nigeria",
    "FIN": "Finnish in Finland",
    "GBR": "British in England and Scotland",
    "GIH": "Gujarati Indian from Houston, Texas",
    "GWD": "Gambian in Western Divisions in the Gambia",
    "IBS": "Iberian Population in Spain",
    "ITU": "Indian Telugu from the UK",
    "JPT": "Japanese in Tokyo, Japan",
    "KHV": "Kinh in Ho Chi Minh City, Vietnam",
    "LWK": "Luhya in Webuye, Kenya",
    "MSL": "Mende in Sierra Leone",
    "MXL": "Mexican Ancestry from Los Angeles, USA",
    "PEL": "Peruvians from Lima, Peru",
    "PJL": "Punjabi in Lahore, Pakistan",
    "PUR": "Puerto Ricans from Puerto Rico",
    "STU": "Sri Lankan Tamil from the UK",
    "TSI": "Toscani in Italia (Tuscany, Italy)",
    "YRI": "Yoruba in Ibadan, Nigeria",
}


def get_default_populations(spark: SparkSession) -> DataFrame:
    """Return `DISPLAY_NAMES` as a populations table."""
    rows = [{"pop": pop, "display_name": name} for pop, name in DISPLAY_NAMES.items()]
    return create_local_dataframe(spark, rows, SCHEMAS["populations"]).coalesce(1)
