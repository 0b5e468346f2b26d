SELECT DISTINCT plant_id, capacity_kwp FROM inverter_capacity
