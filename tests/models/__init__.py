"""Pure Python reference models of the jobs, processing one row at a time in arrival order.

Each model is named after its job and returns the expected rows as tuples. The models share no code
with the library under test; they use the standard library's JSON, XML, CSV and time zone support.
"""

import inspect

from tests.models import (
    booking,
    cdp,
    crm,
    crm_partners,
    dms_formats,
    dms_loads,
    dms_zones,
    inventory,
    monitoring,
)
from tests.models.basics import tables

MODELS = {
    name: function
    for module in (
        booking,
        cdp,
        crm,
        crm_partners,
        dms_formats,
        dms_loads,
        dms_zones,
        inventory,
        monitoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if getattr(function, "is_model", False)
}


def expected_rows(job: str, source: str) -> list[tuple]:
    rows = list(MODELS[job](tables(source)))
    assert rows, f"the tables give {job} nothing to do"
    return rows
