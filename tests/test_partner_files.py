"""Test file layouts and fields missing from the sample tables, using small synthetic files."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from forecourt import jobs
from tests.support import assert_same_rows, parse_utc, feed, collect_rows, write_source


@pytest.fixture
def load_folder(spark, tmp_path, target):
    def run_job(job, domain, path, text):
        (file := tmp_path / "drop" / path).parent.mkdir(parents=True)
        file.write_text(text)
        source = write_source(
            tmp_path, dealer_links=[{"domain": domain, "account_id": "A"}]
        )
        return job(spark, source, target, folder=str(tmp_path / "drop"))

    return run_job


def xml(root, *children, **values):
    return f"<{root}>{''.join(f'<{tag}>{value}</{tag}>' for tag, value in values.items())}{''.join(children)}</{root}>"


def wrap_in_envelope(record):
    return xml(
        "Document", xml("ApplicationArea", xml("Sender", DealerNumber=1)), record
    )


SERVICED_VEHICLE_XML = """
    <ServVehicle>
        <Vehicle VehicleMake="IRV" MakeName="Irvata" VehicleYr="2019"><VehicleDetail OdomReading="52000"/></Vehicle>
        <VehicleServInfo LastRONo="6" LastRODate="03/07/2025"/>
    </ServVehicle>
    <CustRecord><ContactInfo LastName="Holt"><Address Zip="02134"/></ContactInfo></CustRecord>"""


def test_large_files_preserve_row_order_across_input_splits(spark, settings, tmp_path):
    codes = [f"é{no * 7919 % 3001}" for no in range(3000)]
    file_contents = {
        "a.csv": "\ufeff\r\n\r\nRO Number,Operation Codes\r\n"
        + "".join(f"1,{code}\r\n" for code in codes),
        "b.csv": "operation codes,ro number\n"
        + "\n\n".join(f"{code},2" for code in reversed(codes)),
    }
    (folder := tmp_path / "D").mkdir()
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        assert (
            spark.read.text(str(folder)).select(spark_partition_id()).distinct().count()
            > 10
        )
        orders = jobs.repair_order_history_format(spark, "unused", folder=str(folder))
    assert_same_rows(
        orders["ro_no", "op_codes.op_code"], [("1", codes), ("2", codes[::-1])]
    )


def test_loads_consumers_from_csv(load_folder):
    text = "account_id,customer_id,phone_number,dms_vendor_name\nA,c,1,ELM"
    consumers = load_folder(
        jobs.consumer_load, "cdp", "service/consumers/D/2025/3/1/a.csv", text
    )
    assert_same_rows(
        consumers["product", "customer_id", "phone", "vendor_name"],
        [("service", "c", "1", "ELM")],
    )


def test_loads_inventory_from_csv(load_folder):
    text = "VIN,StockNo,AdvertisedPrice\nV,S,1\nV,S,2"
    inventory = load_folder(
        jobs.inventory_snapshot_load, "inventory", "D/D_Inventory_1741343400.csv", text
    )
    assert_same_rows(
        inventory["vin", "list_price", "feed_at"],
        [("V", 2.0, parse_utc("2025-03-07T10:30"))],
    )


def test_truncated_inventory_file_fails_instead_of_retiring_vehicles(load_folder):
    with pytest.raises(PySparkException, match="bad line 2"):
        load_folder(
            jobs.inventory_snapshot_load,
            "inventory",
            "D/list.csv",
            "VIN,StockNo\nV,S\nW",
        )


def test_loads_identity_matches_from_folder(load_folder):
    profiles = load_folder(
        jobs.identity_match_load,
        "cdp",
        "D/match.txt",
        "MATCH_RESULT|^|ext_consumer_id\r\n1|^|c\r\n",
    )
    assert_same_rows(profiles["dealer_code", "ext_consumer_id"], [("D", "c")])


@pytest.mark.parametrize(
    ("style", "conditions"), [("new_used", "UNN"), ("yes_no", "UNU")]
)
def test_formats_inventory_flat_file(spark, tmp_path, style, conditions):
    body = "DealerID,IsNew,PhotoURL,PriorityOptions,FactoryCertified,HwyMPG\n"
    body += "E,U,a|b, Roof | Mirror,C,31\n,Y,,,,\n,N,,,,"
    source = write_source(
        tmp_path,
        landed_files=[{"feed": "stock_flat", "path": "D_1741343400.csv", "body": body}],
    )
    inventory = jobs.inventory_flat_format(spark, source, style=style).orderBy(
        "position"
    )
    assert collect_rows(inventory["new_or_used", "received_at"]) == [
        (code, parse_utc("2025-03-07T10:30")) for code in conditions
    ]
    assert collect_rows(
        inventory[
            "dealer_code", "photo_url", "priority_options", "certified", "highway_mpg"
        ].limit(2)
    ) == [
        ("E", "a", ("Roof", "Mirror"), True, 31),
        ("D", None, (), False, None),
    ]


LONG_TEXT = "long" * 3000
LONG_OPERATION_XML = xml(
    "Details", xml("AppointmentDetail", LineType="A", LaborOpCode="O")
)
