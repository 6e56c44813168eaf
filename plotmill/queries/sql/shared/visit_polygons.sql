SELECT * FROM settled_visits JOIN WITHIN(settled_visits) USING (x, y)
