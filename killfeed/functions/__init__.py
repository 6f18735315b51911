"""Column expressions shared by the analyses."""

from killfeed.functions.expressions import (cause_group, game_phase, grid_cell, kill_distance_m,
                                            killer_positions_present, positions_nonzero,
                                            positions_present, rounded_ratio, top_k, utc_start)

__all__ = [
    "cause_group", "game_phase", "grid_cell", "kill_distance_m", "killer_positions_present",
    "positions_nonzero", "positions_present", "rounded_ratio", "top_k", "utc_start",
]
