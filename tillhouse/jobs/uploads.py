"""Load manual uploads, accepting or rejecting each one in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import ISO_OR_US_DATE_PARSERS
from tillhouse.jobs.batches import LoadOptions, load_batch
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.skew import prepare_join_side
from tillhouse.plans.integrity import validate_uploads
from tillhouse.runtime import run_in_parallel, materialise
from tillhouse.tables import REFUSED_UPLOADS
from tillhouse.warehouse import Warehouse

_UPLOAD_LOAD_OPTIONS = LoadOptions(
    date_forms=ISO_OR_US_DATE_PARSERS, batch_order="upload_id"
)


def load_uploads(warehouse: Warehouse, uploads: DataFrame, batch_id: str) -> DataFrame:
    """Load valid uploads, quarantine invalid ones, and return the validation results.

    All accepted uploads, however many, are loaded as one logged batch named ``batch_id``, so the
    call is idempotent.
    """
    validation_results = materialise(validate_uploads(uploads))
    rejection_reasons = validation_results.where("reason IS NOT NULL").select(
        "upload_id", "reason"
    )
    validated = materialise(
        uploads.join(prepare_join_side(rejection_reasons), "upload_id", "left")
    )
    rejected = find_new_rows(
        validated.where("reason IS NOT NULL"),
        warehouse.read(REFUSED_UPLOADS),
        REFUSED_UPLOADS.key,
    )
    # A quantity overflow rejects the upload only on a sale line. On other lines it becomes null.
    accepted = validated.where("reason IS NULL").withColumns(
        {"src_ord": F.col("line_id"), "quantity": F.col("quantity").try_cast("int")}
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(REFUSED_UPLOADS, rejected),
        lambda: load_batch(warehouse, accepted, batch_id, _UPLOAD_LOAD_OPTIONS),
    )
    return validation_results
