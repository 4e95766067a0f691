SELECT * EXCLUDE (model) FROM {case_areas} WHERE model = 'all'
