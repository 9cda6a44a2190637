"""The data catalog of the gold layer: what every column means and holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.profile import profile_columns
from strata.sources.schemas import GOLD

DESCRIPTIONS = {
    "dim_customers": {
        "customer_key": "Surrogate key of the customer in the star, 1 to N; newly assigned by every build",
        "customer_id": "Customer id in the CRM",
        "customer_number": "Customer number shared by the CRM and the ERP system",
        "first_name": "First name",
        "last_name": "Last name",
        "country": "Country of residence from the ERP system; n/a if blank there, NULL if the customer is missing there",
        "marital_status": "Married, Single or n/a",
        "gender": "Male, Female or n/a: from the CRM, or from the ERP system where the CRM doesn't know",
        "birthdate": "Date of birth from the ERP system; NULL if unknown or in the future",
        "create_date": "Day the CRM record was created",
    },
    "dim_products": {
        "product_key": "Surrogate key of the current product version in the star, 1 to N; newly assigned by every build",
        "product_id": "Id of the product version in the CRM",
        "product_number": "Product number, as sales lines name it",
        "product_name": "Product name",
        "category_id": "Category code from the product's CRM key",
        "category": "Product category; NULL if the code is unknown",
        "subcategory": "Product subcategory",
        "maintenance": "Whether the product needs maintenance, Yes or No",
        "cost": "Unit cost in whole currency units; 0 if unknown",
        "product_line": "Mountain, Road, Other Sales, Touring or n/a",
        "start_date": "First day on which this version is valid",
    },
    "fact_sales": {
        "order_number": "Number of the order that the line belongs to",
        "product_key": "Product sold, a key of dim_products; NULL if the product is unknown",
        "customer_key": "Buyer, a key of dim_customers; NULL if the customer is unknown",
        "order_date": "Day of the order; NULL if the source holds no valid date",
        "shipping_date": "Day of shipment",
        "due_date": "Day on which payment is due",
        "sales_amount": "Amount of the line in whole currency units, repaired where it didn't match quantity and price",
        "quantity": "Units sold",
        "price": "Price per unit, derived from the amount where it was missing or not positive",
    },
}


def gold_data_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the given gold objects: type, meaning, fill, distinct values and range."""
    documented = []
    for name, table in tables.items():
        notes = [
            (f.name, f.dataType.simpleString().upper(), DESCRIPTIONS[name][f.name]) for f in GOLD[name].fields
        ]
        notes = table.sparkSession.createDataFrame(notes, "column_name string, data_type string, description string")
        profile = profile_columns(table.select(*GOLD[name].names))
        documented.append(
            profile.join(F.broadcast(notes), "column_name").select(
                F.lit(name).alias("object_name"), "column_name", "position", "data_type", "description", "row_count",
                (F.col("row_count") - F.col("filled")).alias("null_count"), F.col("distinct_values").alias("distinct_count"),
                "min_value", "max_value",
            )
        )
    return reduce(DataFrame.unionByName, documented)
