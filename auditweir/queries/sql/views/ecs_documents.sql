SELECT * FROM ecs_fields WHERE row_id IS NOT NULL
