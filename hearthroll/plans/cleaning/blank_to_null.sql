SELECT unnest(['region', 'locality_name', 'address', 'full_address', 'description']) AS column_name,
       unnest([raw.region, raw.locality_name, raw.address, raw.full_address, raw.description]) AS raw_value,
       unnest([region, locality_name, address, full_address, description]) AS value
FROM traced
