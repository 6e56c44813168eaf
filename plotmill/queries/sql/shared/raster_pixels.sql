SELECT tile_x * 32 + i % 32 AS px, tile_y * 32 + i // 32 AS py, pixel_value, class_value, class_name
FROM (SELECT tile_x, tile_y, unnest(range(1024)) AS i, unnest(pixels[:1024]) AS pixel_value FROM landcover_tiles)
LEFT JOIN landcover_classes ON class_value = pixel_value
