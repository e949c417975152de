-- The rectangle that stands for each object and side.
WITH rectangles AS (
    SELECT DISTINCT string_split(aoi_name, '_')[3] AS object, string_split(aoi_name, '_')[5] AS side,
           x1 AS x_left, x2 AS x_right, y1 AS y_top, y3 AS y_bottom,
           x2 - x1 AS width, y3 - y1 AS height
    FROM aoi_boxes ANTI JOIN invalid_aoi_boxes USING (aoi_name, x1, x2, x3, x4, y1, y2, y3, y4)
), lone AS (
    SELECT * FROM rectangles QUALIFY count(*) OVER (PARTITION BY object, side) = 1
)
SELECT * FROM lone
UNION
SELECT r.*
FROM rectangles r JOIN lone l ON r.object = l.object AND r.side <> l.side AND r.width = l.width
QUALIFY count(*) OVER (PARTITION BY r.object, r.side) = 1
