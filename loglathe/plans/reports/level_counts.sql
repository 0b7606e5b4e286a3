SELECT level, count(*) AS n FROM untimed GROUP BY level
