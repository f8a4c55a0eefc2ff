-- The records that the silver statements read, unless a statement binds others.
SELECT DISTINCT * FROM station_records
