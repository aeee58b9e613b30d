{_board}
{_day}
