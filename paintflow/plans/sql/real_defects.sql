SELECT * FROM defect_details WHERE station IN (1, 2, 3, 4, 5) AND (diameter > 0 OR isnan(diameter))
