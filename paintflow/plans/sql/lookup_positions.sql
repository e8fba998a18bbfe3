SELECT 'tag' AS lookup_kind, * FROM rb_positions WHERE tag = '.Q000000_AP01.Rd.BodyRec'
UNION ALL
(SELECT 'rb_index', * FROM rb_positions WHERE rb_index = 'AP02' ORDER BY id LIMIT 1)
UNION ALL
SELECT 'plc', * FROM rb_positions WHERE plc = 'Q000000'
UNION ALL
SELECT 'carrier', * FROM rb_positions WHERE carrier_id = '00'
