CASE WHEN '{value}' IN header THEN coalesce({value}, 'Unknown') END
