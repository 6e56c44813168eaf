SELECT primarykey, polygon_id, layer FROM visit_polygons
