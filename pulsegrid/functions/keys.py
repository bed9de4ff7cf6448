"""Keys that link requests to the catalog and identify visitors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product id in plain decimal: no sign, blanks, padding or other digits.
PLAIN_DECIMAL = r"\A(?:0|[1-9][0-9]{0,18})\z"


def catalog_key(product_id_text: Column) -> Column:
    """The catalog id a raw request parameter names, or null.

    Only plain decimal text names a product, so '07', ' 7', '７', '7;' and
    '-12' give null and therefore never join.
    """
    return F.when(product_id_text.rlike(PLAIN_DECIMAL),
                  product_id_text.try_cast("bigint"))


def visitor_id(uid: Column, request_id: Column) -> Column:
    """The cookie id, or a stable new id derived from the request number.

    Each cookieless request becomes its own visitor, and reruns agree.
    An empty cookie is kept as it is.
    """
    return F.coalesce(uid, F.concat(F.lit("anon-"),
                                    F.md5(request_id.cast("string"))))
