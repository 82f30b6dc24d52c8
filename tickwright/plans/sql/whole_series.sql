SELECT symbol AS id, ts, price FROM $ticks_in_force
