-- The readings in which the array delivers, with their uncorrected ratio.
SELECT *, ac_power / dc_power AS ratio
FROM generation
WHERE dc_power > 0
