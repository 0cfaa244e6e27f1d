SELECT unnest(range(13))::INT AS tier, unnest([
    'Match', 'UEI + Address', 'UEI + Zip', 'UEI + City', 'UEI + CD', 'UEI + State', 'CD + Zip',
    'CD + City', 'Zip Only', 'ZCTA Centroid', 'County Centroid', 'CD Only', 'Unlocated']) AS match
