WITH
-- include: _feeds.sql
SELECT * FROM cleansed_actions
