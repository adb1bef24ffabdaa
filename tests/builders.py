"""Small hand-built billing, device and asset frames for unit tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from assetrecon import schemas

INSTALLED = dt.datetime(2020, 5, 1)


def billing_row(sid, radio, register, meter="M1", **over):
    row = {
        "service_id": sid, "meter_no": meter, "location_id": 42, "location_on_property": "FRONT YARD",
        "service_type": "WA", "meter_size": "5/8", "seq_no": 1, "address": "1 MAIN ST", "cycle": 7,
        "install_date": INSTALLED, "cycle_route": "07-0001", "meter_make": "ARDENFLOW", "radio": radio,
        "register": register, "jurisdiction": "CTY", "rate_class": "RES1", "customer_name": "DOE, JANE",
        "masked_meter_no": "XXXXX" + meter[-5:],
    }
    row.update(over)
    return tuple(row[c] for c in schemas.BILLING_COLUMNS)


def billing(spark, rows):
    return spark.createDataFrame(rows, schemas.BILLING)


def device_row(radio, register, lat=35.78, lon=-78.8, installed=None):
    return (radio, register, installed, lat, lon)


def devices(spark, rows):
    return spark.createDataFrame(rows, schemas.DEVICES)


def asset_from_billing(b: tuple, object_id: int, status=1, x=2050000.0, y=700000.0, **over):
    bill = dict(zip(schemas.BILLING_COLUMNS, b))
    row = {"asset_" + k: v for k, v in bill.items() if k not in ("cycle_route", "masked_meter_no")}
    row.update(asset_object_id=object_id, asset_status=status, asset_x=x, asset_y=y, asset_created_user="editor",
               asset_created_date=dt.datetime(2016, 1, 1), asset_last_edited_user="editor",
               asset_last_edited_date=dt.datetime(2017, 1, 1))
    row.update({"asset_" + k: v for k, v in over.items()})
    return tuple(row.get(c) for c in schemas.ASSET_COLUMNS)


def assets(spark, rows):
    return spark.createDataFrame(rows, schemas.ASSETS)
