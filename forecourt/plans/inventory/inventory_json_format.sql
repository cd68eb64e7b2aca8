-- The vehicles of JSON stock feeds, with the dealer and time that the file's name gives.
WITH files AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"Inventory": {"listOfVehicles": [{
            "VehicleInfo": {"VIN": "VARCHAR", "StockNumber": "VARCHAR", "Year": "INTEGER",
                            "IsNew": "BOOLEAN", "IsCertified": "BOOLEAN"},
            "Pricing": {"List": "DOUBLE"},
            "ListOfPhotos": [{"PhotoUrl": "VARCHAR"}],
            "ListOfOptions": [{"Header": "VARCHAR", "Description": "VARCHAR"}]}]}}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'stock_json' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), vehicles AS (
    SELECT
        file_id,
        regexp_extract(path, '([^/]*)_(\d{1,10})\.json$', ['dealer_code', 'seconds']) AS name,
        unnest(doc.Inventory.listOfVehicles) AS vehicle,
        generate_subscripts(doc.Inventory.listOfVehicles, 1)::INTEGER AS position
    FROM files
), described AS (
    SELECT *, [o FOR o IN coalesce(vehicle.ListOfOptions, []) IF o.Description IS NOT NULL] AS equipment FROM vehicles
)
SELECT
    file_id,
    position,
    name.dealer_code,
    make_timestamp(TRY_CAST(name.seconds AS BIGINT) * 1000000) AS received_at,
    vehicle.VehicleInfo.VIN AS vin,
    vehicle.VehicleInfo.StockNumber AS stock_no,
    vehicle.VehicleInfo.Year AS model_year,
    vehicle.VehicleInfo.IsCertified AS certified,
    vehicle.Pricing.List AS list_price,
    if(vehicle.VehicleInfo.IsNew, 'N', 'U') AS new_or_used,
    vehicle.ListOfPhotos[1].PhotoUrl AS photo_url,
    [o.Description FOR o IN equipment IF o.Header = 'Priority'] AS priority_options,
    [o.Description FOR o IN equipment IF o.Header IS DISTINCT FROM 'Priority'] AS options
FROM described
WHERE name.seconds <> ''
